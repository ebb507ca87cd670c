WITH events AS (
    SELECT invoice_date AS day, invoice_id, amount_usd FROM fact_invoice
    UNION ALL BY NAME
    SELECT submitted_date AS day, slo_met FROM {{fact_slo_log}}
), parts AS (
    SELECT DISTINCT date_trunc('month', day)::DATE AS month, unnest([true, false]) AS is_month_end
    FROM events
    WHERE day IS NOT NULL
)
SELECT month, is_month_end, if(is_month_end, 1, last_day(month) - month)::INTEGER AS day_count,
       count(invoice_id) AS invoice_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS invoice_usd,
       invoice_count / day_count AS invoices_per_day,
       count(slo_met) AS process_count,
       round(1000 * count(*) FILTER (slo_met) / nullif(process_count, 0)) / 10 AS slo_compliance_pct
FROM parts
LEFT JOIN events ON month = date_trunc('month', day) AND is_month_end = (day = last_day(day))
GROUP BY month, is_month_end
