WITH paid AS (
    SELECT fact_invoice.region AS own, dim_vendor.region AS home,
           vendor_name IS NOT NULL AS matched, coalesce(sum(amount_usd), 0) AS usd
    FROM fact_invoice LEFT JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Paid'
    GROUP BY ALL
), seen_from AS (
    SELECT region, matched, usd, own IS NOT DISTINCT FROM region AS is_own,
           matched AND home IS NOT DISTINCT FROM region AS is_home
    FROM paid, (SELECT own AS region FROM paid UNION SELECT home FROM paid WHERE matched)
)
SELECT region,
       sum(if(is_own, usd, 0))::DECIMAL(25, 2) AS by_invoice_region_usd,
       sum(if(is_own AND NOT matched, usd, 0))::DECIMAL(25, 2) AS no_vendor_usd,
       sum(if(is_own AND matched AND NOT is_home, usd, 0))::DECIMAL(25, 2) AS moved_out_usd,
       sum(if(is_home AND NOT is_own, usd, 0))::DECIMAL(25, 2) AS moved_in_usd,
       sum(if(is_home, usd, 0))::DECIMAL(25, 2) AS by_vendor_region_usd
FROM seen_from
GROUP BY region
