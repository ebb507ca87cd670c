SELECT invoice_id, DATE '2024-06-30' AS as_of, (as_of - due_date)::INTEGER AS age_days
FROM {{open_invoices}}
