SELECT platform, coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS spend_usd,
       (sum(spend_usd) OVER ())::DECIMAL(35, 2) AS all_spend_usd,
       round(1000000 * spend_usd / nullif(100 * all_spend_usd, 0)) / 100 + 0 AS spend_share_pct
FROM fact_invoice
WHERE status = 'Paid'
GROUP BY platform
