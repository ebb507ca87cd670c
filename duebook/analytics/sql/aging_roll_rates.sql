WITH ends AS (
    SELECT last_day(DATE '2021-01-01' + to_months(range::INTEGER)) AS month_end,
           last_day(month_end + 1) AS next_end,
           ['not_aged', 'aged_0_30', 'aged_31_60', 'aged_61_90', 'aged_90_plus'] AS buckets
    FROM range(41)
), moves AS (
    SELECT month_end, amount_usd,
           buckets[1 + least((greatest(month_end - due_date, 0) + 29) // 30, 4)] AS from_bucket,
           if(status = 'Paid' AND paid_date <= next_end, 'paid',
              buckets[1 + least((greatest(next_end - due_date, 0) + 29) // 30, 4)]) AS to_bucket
    FROM fact_invoice JOIN ends ON invoice_date <= month_end
    WHERE status NOT IN ('Paid', 'Rejected') OR (status = 'Paid' AND paid_date > month_end)
)
SELECT month_end, from_bucket, to_bucket, count(*) AS invoice_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS amount_usd,
       round(1000 * invoice_count / sum(invoice_count) OVER (PARTITION BY month_end, from_bucket))
           / 10 AS roll_pct
FROM moves
GROUP BY 1, 2, 3
