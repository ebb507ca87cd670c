SELECT platform, count(invoice_id) AS with_invoice_id, count(vendor_id) AS with_vendor_id,
       count(due_date) AS with_due_date, count(amount_usd) AS with_amount_usd
FROM fact_invoice
GROUP BY platform
