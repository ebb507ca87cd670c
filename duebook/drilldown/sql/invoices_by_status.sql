SELECT status, count(*) AS invoice_count FROM fact_invoice GROUP BY status
