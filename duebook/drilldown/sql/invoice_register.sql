SELECT invoice_id, vendor_id AS account, invoice_date AS booked_on,
       (due_date - invoice_date)::INTEGER AS credit_days, amount_usd AS gross_usd
FROM fact_invoice
