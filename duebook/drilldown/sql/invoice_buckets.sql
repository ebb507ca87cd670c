SELECT invoice_id,
       CASE WHEN age_days > 90 THEN 'aged_90_plus' WHEN age_days > 60 THEN 'aged_61_90'
            WHEN age_days > 30 THEN 'aged_31_60' WHEN age_days > 0 THEN 'aged_0_30'
            ELSE 'not_aged' END AS bucket
FROM {{invoice_ages}}
