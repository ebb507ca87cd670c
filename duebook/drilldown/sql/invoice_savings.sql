SELECT invoice_id, amount_usd, round(amount_usd * 0.02, 2)::DECIMAL(25, 2) AS saving_usd
FROM {{open_invoices}}
