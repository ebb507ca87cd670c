SELECT platform, date_trunc('month', invoice_date)::DATE AS month,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS spend_usd,
       (sum(spend_usd) OVER (PARTITION BY platform ORDER BY month NULLS FIRST))::DECIMAL(35, 2)
           AS running_usd
FROM fact_invoice
WHERE status = 'Paid'
GROUP BY 1, 2
