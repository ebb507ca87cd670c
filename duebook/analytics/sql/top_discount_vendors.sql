SELECT vendor_name, category, region, payment_terms_days, total_spend_usd, spend_rank,
       rank() OVER (ORDER BY spend_rank) AS eligible_rank, potential_2pct_saving
FROM {{vendor_spend_concentration}}
WHERE is_discounting_eligible AND total_spend_usd IS NOT NULL
QUALIFY eligible_rank <= 10
