WITH rejected AS MATERIALIZED (
    SELECT record_id, string_agg(rule, ',' ORDER BY rule) AS violations
    FROM {{broken_rules}}
    WHERE feed = 'vendor_feed'
    GROUP BY record_id
)
SELECT record_id, '' AS violations, vendor_id, vendor_name, category, region,
       try_cast(payment_terms_days AS INTEGER) AS payment_terms_days,
       try_cast(is_discounting_eligible AS BOOLEAN) AS is_discounting_eligible, platform
FROM {{offered_vendors}} ANTI JOIN rejected USING (record_id)
UNION ALL BY NAME
SELECT * FROM rejected
