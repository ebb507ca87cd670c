WITH vendors AS (
    SELECT category, dim_vendor.region, vendor_id, sum(amount_usd) AS spend
    FROM fact_invoice JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Paid'
    GROUP BY ALL
    HAVING spend > 0
), shares AS (
    SELECT *, spend / sum(spend) OVER (PARTITION BY category, region) AS share,
           row_number() OVER (PARTITION BY category, region ORDER BY spend DESC, vendor_id) AS place
    FROM vendors
)
SELECT category, region, count(*) AS vendor_count, sum(spend)::DECIMAL(25, 2) AS spend_usd,
       arg_min(vendor_id, place) AS top_vendor_id, max(share) AS top_share,
       sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS hhi
FROM shares
GROUP BY ALL
