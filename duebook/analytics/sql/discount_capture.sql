SELECT vendor_id, year(invoice_date)::INTEGER AS year,
       count(*) AS payment_count,
       count(*) FILTER (paid_date - invoice_date <= 10) AS in_time_count,
       round(0.02 * sum(amount_usd), 2)::DECIMAL(25, 2) AS potential_usd,
       round(0.02 * sum(if(paid_date - invoice_date <= 10, amount_usd, 0)), 2)::DECIMAL(25, 2)
           AS captured_usd,
       (potential_usd - captured_usd)::DECIMAL(25, 2) AS missed_usd
FROM fact_invoice JOIN dim_vendor USING (vendor_id)
WHERE status = 'Paid' AND amount_usd > 0 AND is_discounting_eligible
  AND paid_date - invoice_date IS NOT NULL
GROUP BY 1, 2
