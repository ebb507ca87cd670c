SELECT invoice_id, vendor_id, status, due_date, paid_date, amount_usd
FROM fact_invoice
WHERE paid_date IS NOT NULL
