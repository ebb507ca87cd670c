WITH paid AS (
    SELECT region, date_trunc('quarter', invoice_date) AS start, amount_usd
    FROM fact_invoice
    WHERE status = 'Paid' AND invoice_date IS NOT NULL
), padded AS (
    SELECT * FROM paid
    UNION ALL
    SELECT region, unnest(generate_series(min(start), max(start), INTERVAL 3 MONTH)), 0
    FROM paid
    GROUP BY region
), quarters AS (
    SELECT region, start::DATE AS quarter, sum(amount_usd)::DECIMAL(25, 2) AS spend_usd
    FROM padded
    GROUP BY ALL
), compared AS (
    SELECT *, lag(spend_usd) OVER past AS one_ago, lag(spend_usd, 2) OVER past AS two_ago,
           lag(spend_usd, 4) OVER past AS four_ago
    FROM quarters
    WINDOW past AS (PARTITION BY region ORDER BY quarter)
)
SELECT region, quarter, spend_usd,
       (spend_usd - one_ago)::DECIMAL(25, 2) AS change_usd,
       (spend_usd - 2 * one_ago + two_ago)::DECIMAL(25, 2) AS acceleration_usd,
       (change_usd > 0 AND acceleration_usd > 0) IS TRUE AS is_accelerating,
       if(four_ago > 0, round(100000 * (spend_usd - four_ago) / (100 * four_ago)) / 10 + 0, NULL)
           AS yoy_pct
FROM compared
