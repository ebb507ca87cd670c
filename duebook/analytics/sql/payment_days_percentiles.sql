WITH segments AS (
    SELECT category, dim_vendor.region, is_discounting_eligible, count(*) AS payment_count,
           list_sort(list((paid_date - invoice_date)::INTEGER)) AS days
    FROM fact_invoice JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Paid' AND paid_date - invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (days), days[1] AS min_days,
       days[(50 * payment_count + 99) // 100] AS p50_days,
       days[(90 * payment_count + 99) // 100] AS p90_days,
       days[(99 * payment_count + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM segments
