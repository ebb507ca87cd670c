WITH rejected AS MATERIALIZED (
    SELECT record_id, string_agg(rule, ',' ORDER BY rule) AS violations
    FROM {{broken_rules}}
    WHERE feed = 'slo_feed'
    GROUP BY record_id
)
SELECT record_id, '' AS violations, process_id, region, platform,
       try_cast(submitted_date AS DATE) AS submitted_date,
       try_cast(approved_date AS DATE) AS approved_date,
       try_cast(days_to_approve AS INTEGER) AS days_to_approve,
       try_cast(slo_target_days AS INTEGER) AS slo_target_days,
       (try_cast(days_to_approve AS INTEGER) <= try_cast(slo_target_days AS INTEGER)) IS TRUE
           AS slo_met,
       approver_type
FROM {{offered_approvals}} ANTI JOIN rejected USING (record_id)
UNION ALL BY NAME
SELECT * FROM rejected
