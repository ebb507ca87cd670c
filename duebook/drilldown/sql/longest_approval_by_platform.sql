SELECT platform, max(days_to_approve) AS max_days_to_approve FROM fact_slo_log GROUP BY platform
