SELECT invoice_id, vendor_id, (paid_date - invoice_date)::INTEGER AS days_to_pay,
       (status = 'Paid' AND days_to_pay < 0) IS TRUE AS paid_before_invoice,
       (status = 'Paid' AND days_to_pay > payment_terms_days) IS TRUE AS paid_beyond_terms,
       (status = 'Paid' AND paid_date IS NULL) IS TRUE AS paid_without_date,
       status IS DISTINCT FROM 'Paid' AND paid_date IS NOT NULL AS date_without_payment
FROM fact_invoice LEFT JOIN dim_vendor USING (vendor_id)
WHERE paid_before_invoice OR paid_beyond_terms OR paid_without_date OR date_without_payment
