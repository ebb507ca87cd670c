WITH events AS (
    SELECT platform, region, invoice_date AS day, invoice_id, status FROM fact_invoice
    UNION ALL BY NAME
    SELECT platform, region, submitted_date AS day, slo_met FROM {{fact_slo_log}}
)
SELECT platform, region, date_trunc('month', day)::DATE AS month,
       count(invoice_id) AS invoice_count,
       count(*) FILTER (status IN ('Disputed', 'Rejected')) AS exception_count,
       count(slo_met) AS process_count,
       count(*) FILTER (NOT slo_met) AS breach_count,
       round(1000 * exception_count / nullif(invoice_count, 0)) / 10 AS exception_rate_pct,
       round(1000 * breach_count / nullif(process_count, 0)) / 10 AS breach_rate_pct
FROM events
GROUP BY 1, 2, 3
