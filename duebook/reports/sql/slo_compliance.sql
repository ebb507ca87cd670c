SELECT region, date_trunc('month', submitted_date)::DATE AS month,
       count(*) AS total_processes,
       count(*) FILTER (days_to_approve <= slo_target_days) AS slo_met_count,
       round(1000 * slo_met_count / total_processes) / 10 AS slo_compliance_pct,
       round(10 * sum(days_to_approve) / count(days_to_approve)) / 10 + 0 AS avg_days_to_approve
FROM fact_slo_log
GROUP BY 1, 2
