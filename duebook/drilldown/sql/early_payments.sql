SELECT * FROM {{paid_invoices}} WHERE paid_date < due_date
