SELECT category, dim_vendor.region, is_discounting_eligible,
       count(*) AS payment_count,
       round(10 * sum(paid_date - invoice_date) / count(invoice_date)) / 10 + 0 AS avg_days_to_pay,
       round(sum(payment_terms_days) / count(payment_terms_days)) + 0 AS avg_terms_days,
       round(1000 * count(*) FILTER (paid_date < due_date) / count(*)) / 10
           AS early_payment_rate_pct
FROM fact_invoice JOIN dim_vendor USING (vendor_id)
WHERE status = 'Paid' AND paid_date IS NOT NULL
GROUP BY ALL
