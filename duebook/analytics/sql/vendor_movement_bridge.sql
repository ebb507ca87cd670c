WITH billed AS (
    SELECT vendor_id, date_trunc('month', invoice_date) AS start,
           coalesce(sum(amount_usd), 0) AS usd
    FROM fact_invoice
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT coalesce(this.start, prior.start + INTERVAL 1 MONTH) AS start,
           this.usd AS closing, prior.usd AS opening
    FROM billed this
    FULL JOIN billed prior
        ON prior.vendor_id IS NOT DISTINCT FROM this.vendor_id
       AND prior.start + INTERVAL 1 MONTH = this.start
), months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM billed
)
SELECT start::DATE AS month,
       coalesce(sum(opening), 0)::DECIMAL(25, 2) AS opening_usd,
       count(closing) FILTER (opening IS NULL) AS entered_count,
       coalesce(sum(closing) FILTER (opening IS NULL), 0)::DECIMAL(25, 2) AS entered_usd,
       count(opening) FILTER (closing IS NULL) AS left_count,
       coalesce(-sum(opening) FILTER (closing IS NULL), 0)::DECIMAL(25, 2) AS left_usd,
       sum(greatest(closing - opening, 0))::DECIMAL(25, 2) AS grew_usd,
       sum(least(closing - opening, 0))::DECIMAL(25, 2) AS shrank_usd,
       coalesce(sum(closing), 0)::DECIMAL(25, 2) AS closing_usd
FROM months LEFT JOIN moves USING (start)
GROUP BY start
