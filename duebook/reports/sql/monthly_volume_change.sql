WITH months AS (
    SELECT *, row_number() OVER (ORDER BY month NULLS FIRST) AS place
    FROM (
        SELECT date_trunc('month', invoice_date)::DATE AS month,
               count(*) AS n, sum(amount_usd)::DECIMAL(25, 2) AS usd
        FROM fact_invoice
        GROUP BY ALL
    )
)
SELECT this.month, this.n AS invoice_count, this.usd AS total_amount,
       prior.n AS prev_month_count, prior.usd AS prev_month_amount,
       this.n - prior.n AS count_change,
       round(1000 * (this.n - prior.n) / prior.n) / 10 + 0 AS pct_change
FROM months this
LEFT JOIN months prior ON prior.place = this.place - 1
