WITH entries (region, day, spend, budget) AS (
    SELECT region, invoice_date, coalesce(amount_usd, 0), 0 FROM fact_invoice WHERE status = 'Paid'
    UNION ALL
    SELECT region, budget_date, 0, coalesce(budget_usd, 0) FROM budget_lines
), quarters AS (
    SELECT region, date_trunc('quarter', day)::DATE AS quarter,
           sum(spend)::DECIMAL(25, 2) AS spend_usd, sum(budget)::DECIMAL(25, 2) AS budget_usd
    FROM entries
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(spend_usd) OVER this_year)::DECIMAL(25, 2) AS ytd_spend_usd,
       (sum(budget_usd) OVER this_year)::DECIMAL(25, 2) AS ytd_budget_usd,
       (ytd_spend_usd - ytd_budget_usd)::DECIMAL(25, 2) AS ytd_variance_usd,
       round(100000 * ytd_spend_usd / nullif(100 * ytd_budget_usd, 0)) / 10 + 0 AS budget_used_pct
FROM quarters
WINDOW this_year AS (PARTITION BY region, year(quarter) ORDER BY quarter)
