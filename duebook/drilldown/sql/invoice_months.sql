SELECT invoice_id, date_trunc('month', invoice_date)::DATE AS month, amount_usd FROM fact_invoice
