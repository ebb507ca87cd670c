WITH months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoice_count,
           coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS total_amount
    FROM fact_invoice
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(month) OVER past AS prev_month, lag(invoice_count) OVER past AS prev_count,
           lag(total_amount) OVER past AS prev_amount,
           (invoice_count - prev_count) * (100 * prev_amount)::HUGEINT AS cents
    FROM months
    WINDOW past AS (ORDER BY month)
)
SELECT month, invoice_count, total_amount, prev_month,
       (total_amount - prev_amount)::DECIMAL(25, 2) AS amount_change,
       ((sign(cents) * ((2 * abs(cents) + prev_count) // (2 * prev_count)))::DECIMAL(25, 0) * 0.01)
           ::DECIMAL(25, 2) AS volume_effect,
       (amount_change - volume_effect)::DECIMAL(25, 2) AS value_effect
FROM compared
