WITH suppliers AS (
    SELECT vendor_name, category, dim_vendor.region, is_discounting_eligible, payment_terms_days,
           count(*) AS invoice_count, sum(amount_usd)::DECIMAL(25, 2) AS total_spend_usd
    FROM fact_invoice JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Paid'
    GROUP BY ALL
), in_cents AS (
    SELECT *, (100 * total_spend_usd)::HUGEINT AS cents FROM suppliers
)
SELECT * EXCLUDE (cents),
       round(10000 * cents / nullif(sum(cents) OVER (), 0)) / 100 + 0 AS spend_share_pct,
       rank() OVER (ORDER BY cents DESC NULLS LAST) AS spend_rank,
       round(total_spend_usd * 0.02, 2)::DECIMAL(25, 2) AS potential_2pct_saving
FROM in_cents
