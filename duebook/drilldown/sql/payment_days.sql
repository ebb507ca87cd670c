SELECT invoice_id, (paid_date - invoice_date)::INTEGER AS days_to_pay,
       (paid_date - due_date)::INTEGER AS days_late
FROM fact_invoice
WHERE status = 'Paid'
