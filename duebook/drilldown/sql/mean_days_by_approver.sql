SELECT approver_type, avg(days_to_approve) AS avg_days_to_approve
FROM fact_slo_log
GROUP BY approver_type
