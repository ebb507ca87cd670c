WITH approvals AS (
    SELECT region, date_trunc('month', try_cast(submitted_date AS DATE))::DATE AS month,
           try_cast(days_to_approve AS INTEGER) AS days,
           try_cast(slo_target_days AS INTEGER) AS target
    FROM {{offered_approvals}}
    WHERE NOT malformed
      AND (region IS NULL OR region IN ('APAC', 'EMEA', 'AMER'))
      AND record_id NOT IN (
          SELECT record_id FROM {{check_types}}
          WHERE feed = 'slo_feed'
            AND column_name IN ('submitted_date', 'days_to_approve', 'slo_target_days')
      )
)
SELECT region, month, count(*) AS total_processes,
       count(*) FILTER (days <= target) AS slo_met_count,
       round(1000 * slo_met_count / total_processes) / 10 AS slo_compliance_pct,
       round(10 * sum(days) / count(days)) / 10 + 0 AS avg_days_to_approve
FROM approvals
GROUP BY region, month
