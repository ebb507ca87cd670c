SELECT region, platform, approver_type, count(*) AS process_count FROM fact_slo_log GROUP BY ALL
