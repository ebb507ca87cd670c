SELECT * FROM {{open_invoices}} WHERE due_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-30'
