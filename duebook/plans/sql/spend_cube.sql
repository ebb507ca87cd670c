WITH invoices AS (
    SELECT fact_invoice.*, date_trunc('quarter', invoice_date)::DATE AS quarter, category,
           coalesce(amount_usd, 0) AS usd
    FROM fact_invoice LEFT JOIN dim_vendor USING (vendor_id)
)
SELECT grouping(quarter, region, platform, category)::INTEGER AS rollup_mask,
       quarter, region, platform, category,
       count(*) AS invoice_count,
       count(DISTINCT vendor_id) AS vendor_count,
       sum(usd)::DECIMAL(25, 2) AS total_usd,
       sum(if(status = 'Paid', usd, 0))::DECIMAL(25, 2) AS paid_usd,
       sum(if(status NOT IN ('Paid', 'Rejected'), usd, 0))::DECIMAL(25, 2) AS open_usd
FROM invoices
GROUP BY CUBE (quarter, region, platform, category)
HAVING count(*) > 0
