WITH payments AS (
    SELECT category, dim_vendor.region,
           if(is_discounting_eligible, paid_date - invoice_date, NULL) AS eligible,
           if(NOT is_discounting_eligible, paid_date - invoice_date, NULL) AS other
    FROM fact_invoice JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Paid' AND coalesce(eligible, other) IS NOT NULL
)
SELECT category, region, count(eligible) AS eligible_count, count(other) AS other_count,
       avg(eligible) AS eligible_mean_days, avg(other) AS other_mean_days,
       eligible_mean_days - other_mean_days AS difference_days,
       sqrt(var_samp(eligible) / eligible_count + var_samp(other) / other_count) AS standard_error,
       difference_days / nullif(standard_error, 0) AS t_statistic
FROM payments
GROUP BY category, region
