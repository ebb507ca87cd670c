WITH owed AS (
    SELECT dim_vendor.region, category, DATE '2024-06-30' - due_date AS age, amount_usd AS usd
    FROM fact_invoice LEFT JOIN dim_vendor USING (vendor_id)
    WHERE status NOT IN ('Paid', 'Rejected')
)
SELECT CASE grouping(region, category) WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'total' END
           AS rollup_level,
       region, category, count(*) AS invoice_count,
       coalesce(sum(usd), 0)::DECIMAL(25, 2) AS total_exposure_usd,
       coalesce(sum(usd) FILTER (age IS NULL), 0)::DECIMAL(25, 2) AS no_due_date_usd,
       coalesce(sum(usd) FILTER (age <= 0), 0)::DECIMAL(25, 2) AS not_overdue_usd,
       coalesce(sum(usd) FILTER (age BETWEEN 1 AND 30), 0)::DECIMAL(25, 2) AS aged_0_30,
       coalesce(sum(usd) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(25, 2) AS aged_31_60,
       coalesce(sum(usd) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(25, 2) AS aged_61_90,
       coalesce(sum(usd) FILTER (age >= 91), 0)::DECIMAL(25, 2) AS aged_90_plus
FROM owed
GROUP BY ROLLUP (region, category)
