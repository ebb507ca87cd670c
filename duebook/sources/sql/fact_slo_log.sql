SELECT * EXCLUDE (approver_type),
       (days_to_approve <= slo_target_days) IS TRUE AS slo_met,
       approver_type
FROM fact_slo_log
