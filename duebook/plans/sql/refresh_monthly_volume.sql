WITH invoices (is_after, invoice_date, usd) AS (
    SELECT false, invoice_date, coalesce(amount_usd, 0) FROM fact_invoice
    UNION ALL
    SELECT true, invoice_date, coalesce(amount_usd, 0) FROM {{merge_invoice_changes}}
)
SELECT date_trunc('month', invoice_date)::DATE AS month,
       count(*) FILTER (NOT is_after) AS count_before,
       sum(if(is_after, 0, usd))::DECIMAL(25, 2) AS amount_before,
       count(*) FILTER (is_after) AS count_after,
       sum(if(is_after, usd, 0))::DECIMAL(25, 2) AS amount_after,
       count_before <> count_after OR amount_before <> amount_after AS restated
FROM invoices
GROUP BY 1
