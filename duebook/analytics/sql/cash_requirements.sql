WITH owed AS (
    SELECT *, coalesce(amount_usd, 0) AS usd,
           date_trunc('week', greatest(due_date, DATE '2024-07-01'))::DATE AS week_start
    FROM fact_invoice
    WHERE status NOT IN ('Paid', 'Rejected')
)
SELECT region, week_start, count(*) AS invoice_count,
       sum(usd)::DECIMAL(25, 2) AS required_usd,
       sum(if(due_date < DATE '2024-06-30', usd, 0))::DECIMAL(25, 2) AS overdue_usd,
       sum(if(status = 'Disputed', usd, 0))::DECIMAL(25, 2) AS disputed_usd,
       (sum(required_usd) OVER (PARTITION BY region ORDER BY week_start))::DECIMAL(35, 2)
           AS cumulative_usd
FROM owed
GROUP BY region, week_start
