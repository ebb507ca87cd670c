WITH targets AS (
    SELECT process_id, days_to_approve AS days, slo_target_days AS old_target,
           CASE WHEN submitted_date >= DATE '2024-01-01' AND region = 'APAC' THEN 10
                WHEN submitted_date >= DATE '2024-01-01' AND region = 'AMER' THEN 5
                ELSE slo_target_days END AS new_target
    FROM fact_slo_log
)
SELECT process_id, new_target AS slo_target_days, (days <= new_target) IS TRUE AS slo_met,
       slo_met <> ((days <= old_target) IS TRUE) AS flipped
FROM targets
