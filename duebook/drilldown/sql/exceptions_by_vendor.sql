SELECT vendor_id, count(*) AS invoice_count,
       count(*) FILTER (status IN ('Disputed', 'Rejected')) AS exception_count
FROM fact_invoice
GROUP BY vendor_id
