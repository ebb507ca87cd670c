WITH laid_out AS (
    SELECT invoice_id, vendor_id, amount_usd,
           (sum(amount_usd) OVER (ORDER BY invoice_id))::DECIMAL(25, 2) AS cumulative_usd
    FROM fact_invoice
    WHERE status = 'Paid' AND amount_usd > 0
)
SELECT *, (
    floor(cumulative_usd + 50000)::HUGEINT // 100000
    - floor(cumulative_usd - amount_usd + 50000)::HUGEINT // 100000
)::BIGINT AS hit_count
FROM laid_out
WHERE hit_count > 0
