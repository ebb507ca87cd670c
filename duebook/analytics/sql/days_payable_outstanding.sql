WITH taken AS (
    SELECT *, coalesce(amount_usd, 0) AS usd
    FROM fact_invoice
    WHERE status <> 'Rejected' AND invoice_date IS NOT NULL
), entries (region, start, billed, paid) AS (
    SELECT region, date_trunc('month', invoice_date), usd, 0 FROM taken
    UNION ALL
    SELECT region, date_trunc('month', coalesce(paid_date, invoice_date)), 0, usd
    FROM taken
    WHERE status = 'Paid'
), months AS (
    SELECT region, start::DATE AS month, sum(billed)::DECIMAL(25, 2) AS billed_usd,
           sum(paid)::DECIMAL(25, 2) AS paid_usd
    FROM (
        SELECT * FROM entries WHERE start <= DATE '2024-06-01'
        UNION ALL
        SELECT region, unnest(generate_series(min(start), DATE '2024-06-01', INTERVAL 1 MONTH)), 0, 0
        FROM entries
        GROUP BY region
    )
    GROUP BY ALL
), balances AS (
    SELECT *, (sum(billed_usd - paid_usd) OVER past)::DECIMAL(25, 2) AS balance_usd,
           sum(billed_usd) OVER (past ROWS 2 PRECEDING) AS purchases,
           date_diff('day', month - INTERVAL 2 MONTH, month + INTERVAL 1 MONTH) AS days
    FROM months
    WINDOW past AS (PARTITION BY region ORDER BY month)
)
SELECT * EXCLUDE (purchases, days),
       if(purchases > 0, round(1000 * days * balance_usd / (100 * purchases)) / 10 + 0, NULL)
           AS days_payable
FROM balances
