WITH new_vendors AS MATERIALIZED (
    SELECT * FROM {{load_vendors}}
), new_invoices AS (
    SELECT amount_usd, record_id NOT IN (
        SELECT record_id FROM {{broken_rules}} WHERE feed = 'invoice_feed' AND rule <> 'foreign_key'
    ) AND (vendor_id IS NULL OR vendor_id IN (
        SELECT vendor_id FROM dim_vendor UNION SELECT vendor_id FROM new_vendors
    )) AS accepted
    FROM {{typed_invoice_records}}
), entries (table_name, fate, control) AS (
    SELECT 'fact_invoice', 'stored', amount_usd FROM fact_invoice
    UNION ALL
    SELECT 'fact_invoice', if(accepted, 'accepted', 'rejected'), amount_usd FROM new_invoices
    UNION ALL
    SELECT 'dim_vendor', 'stored', is_discounting_eligible::INTEGER FROM dim_vendor
    UNION ALL
    SELECT 'dim_vendor', if(violations = '', 'accepted', 'rejected'),
           is_discounting_eligible::INTEGER
    FROM new_vendors
    UNION ALL
    SELECT 'fact_slo_log', 'stored', (days_to_approve <= slo_target_days)::INTEGER FROM fact_slo_log
    UNION ALL
    SELECT 'fact_slo_log', if(violations = '', 'accepted', 'rejected'), slo_met::INTEGER
    FROM {{load_slo_log}}
    UNION ALL
    SELECT unnest(['dim_vendor', 'fact_invoice', 'fact_slo_log']), NULL, NULL
)
SELECT table_name,
       count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'accepted') AS accepted_count,
       count(*) FILTER (fate = 'rejected') AS rejected_count,
       rows_before + accepted_count AS rows_after,
       coalesce(sum(control) FILTER (fate <> 'rejected'), 0)::DECIMAL(25, 2) AS control_total
FROM entries
GROUP BY table_name
