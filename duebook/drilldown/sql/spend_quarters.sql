SELECT invoice_id, date_trunc('quarter', invoice_date)::DATE AS spend_quarter,
       date_trunc('quarter', paid_date)::DATE AS cash_quarter
FROM fact_invoice
WHERE status = 'Paid'
