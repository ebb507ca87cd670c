WITH published (table_name, slice, key, value) AS (
    SELECT 'fact_invoice', status, invoice_id, amount_usd FROM fact_invoice
    UNION ALL
    SELECT 'dim_vendor', region, vendor_id, payment_terms_days FROM dim_vendor
    UNION ALL
    SELECT 'fact_slo_log', slo_met::VARCHAR, process_id, days_to_approve FROM {{fact_slo_log}}
)
SELECT table_name, slice, count(*) AS row_count, min(key) AS min_key, max(key) AS max_key,
       sum(value)::DECIMAL(25, 2) AS value_total
FROM published
GROUP BY ALL
