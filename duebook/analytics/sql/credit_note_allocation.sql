WITH stretches AS (
    SELECT vendor_id, invoice_id, amount_usd,
           sum(abs(amount_usd)) OVER (
               PARTITION BY vendor_id, amount_usd < 0 ORDER BY invoice_date NULLS FIRST, invoice_id
           ) AS high,
           high - abs(amount_usd) AS low
    FROM fact_invoice
    WHERE status NOT IN ('Paid', 'Rejected')
)
SELECT vendor_id, credit.invoice_id AS credit_id, debit.invoice_id,
       (least(credit.high, debit.high) - greatest(credit.low, debit.low))::DECIMAL(15, 2)
           AS applied_usd
FROM stretches credit JOIN stretches debit USING (vendor_id)
WHERE credit.amount_usd < 0 AND debit.amount_usd > 0
  AND credit.low < debit.high AND debit.low < credit.high
