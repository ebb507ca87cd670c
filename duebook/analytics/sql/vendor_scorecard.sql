WITH billed AS (
    SELECT vendor_id, invoice_id, invoice_date, status, coalesce(amount_usd, 0) AS usd,
           if(status = 'Paid', paid_date - invoice_date, NULL) AS days,
           avg(days) OVER (PARTITION BY category) AS category_days
    FROM dim_vendor LEFT JOIN fact_invoice USING (vendor_id)
)
SELECT vendor_id, count(invoice_id) AS invoice_count,
       count(*) FILTER (status IN ('Disputed', 'Rejected')) AS exception_count,
       max(invoice_date) AS last_invoice_date,
       sum(if(status = 'Paid', usd, 0))::DECIMAL(25, 2) AS paid_usd,
       sum(if(status NOT IN ('Paid', 'Rejected'), usd, 0))::DECIMAL(25, 2) AS open_usd,
       avg(days) AS avg_days_to_pay,
       max(category_days) AS category_avg_days_to_pay
FROM billed
GROUP BY vendor_id
