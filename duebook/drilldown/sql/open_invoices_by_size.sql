SELECT *, row_number() OVER (ORDER BY amount_usd DESC NULLS LAST, invoice_id) AS size_position
FROM {{open_invoices}}
