SELECT platform,
       count(*) AS total_invoices,
       count(*) FILTER (status = 'Disputed') AS disputed_count,
       count(*) FILTER (status = 'Rejected') AS rejected_count,
       count(*) FILTER (status = 'Pending' AND due_date < DATE '2024-06-30') AS overdue_count,
       round(1000 * (disputed_count + rejected_count) / total_invoices) / 10 AS exception_rate_pct
FROM fact_invoice
GROUP BY platform
