SELECT platform,
       coalesce(sum(amount_usd) FILTER (bucket = 'aged_0_30'), 0)::DECIMAL(25, 2) AS aged_0_30,
       coalesce(sum(amount_usd) FILTER (bucket = 'aged_31_60'), 0)::DECIMAL(25, 2) AS aged_31_60,
       coalesce(sum(amount_usd) FILTER (bucket = 'aged_61_90'), 0)::DECIMAL(25, 2) AS aged_61_90,
       coalesce(sum(amount_usd) FILTER (bucket = 'aged_90_plus'), 0)::DECIMAL(25, 2) AS aged_90_plus
FROM fact_invoice JOIN {{invoice_buckets}} USING (invoice_id)
GROUP BY platform
