SELECT 'vendor_feed' AS feed, record_id, 'is_discounting_eligible' AS column_name,
       is_discounting_eligible AS default_value
FROM {{offered_vendors}}
WHERE NOT json_exists(body, 'is_discounting_eligible')
UNION ALL
SELECT 'slo_feed', record_id, 'slo_target_days', slo_target_days
FROM {{offered_approvals}}
WHERE NOT json_exists(body, 'slo_target_days')
