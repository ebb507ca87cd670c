SELECT invoice_id, nullif(due_date - invoice_date, 0)::INTEGER AS credit_days,
       round(1000 * (paid_date - invoice_date) / credit_days) / 10 + 0 AS credit_used_pct
FROM fact_invoice
WHERE status = 'Paid'
