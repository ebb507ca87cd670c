SELECT approver_type, date_trunc('month', submitted_date)::DATE AS month, count(*) AS process_count
FROM fact_slo_log
GROUP BY ALL
