WITH vendors AS (
    SELECT vendor_id, sum(amount_usd)::DECIMAL(25, 2) AS spend_usd
    FROM fact_invoice
    WHERE status = 'Paid' AND vendor_id IS NOT NULL
    GROUP BY vendor_id
    HAVING spend_usd > 0
)
SELECT *, row_number() OVER by_size AS spend_position,
       (sum(spend_usd) OVER by_size)::DECIMAL(35, 2) AS cumulative_usd,
       cumulative_usd / sum(spend_usd) OVER () AS cumulative_share,
       CASE WHEN cumulative_usd - spend_usd < 0.80 * sum(spend_usd) OVER () THEN 'A'
            WHEN cumulative_usd - spend_usd < 0.95 * sum(spend_usd) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM vendors
WINDOW by_size AS (ORDER BY spend_usd DESC, vendor_id)
