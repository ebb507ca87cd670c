SELECT * FROM {{open_invoices}} WHERE status = 'Pending' AND due_date < DATE '2024-06-30'
