WITH breaches AS (
    SELECT *, days_to_approve AS days, days_to_approve::BIGINT - slo_target_days AS excess
    FROM fact_slo_log
    WHERE (days_to_approve <= slo_target_days) IS NOT TRUE
)
SELECT region, platform, approver_type,
       count(*) AS breach_count,
       round(10 * sum(days) / count(days)) / 10 + 0 AS avg_days_to_approve,
       max(days) AS max_days_to_approve,
       round(10 * sum(excess) / count(excess)) / 10 AS avg_days_over_slo
FROM breaches
GROUP BY ALL
