WITH approvals AS (
    SELECT region, submitted_date, approved_date, slo_target_days, count(*) AS n
    FROM fact_slo_log
    WHERE submitted_date <= coalesce(approved_date, submitted_date)
    GROUP BY ALL
), days AS (
    SELECT generate_series::DATE AS day
    FROM generate_series(DATE '2021-01-01', DATE '2024-06-30', INTERVAL 1 DAY)
), states AS (
    SELECT *, submitted_date <= day AND (approved_date <= day) IS NOT TRUE AS waiting
    FROM approvals, days
)
SELECT day AS backlog_date, region,
       sum(if(submitted_date = day, n, 0))::BIGINT AS submitted_count,
       sum(if(approved_date = day, n, 0))::BIGINT AS approved_count,
       sum(if(waiting, n, 0))::BIGINT AS waiting_count,
       sum(if(waiting AND day - submitted_date > slo_target_days, n, 0))::BIGINT
           AS past_target_count
FROM states
GROUP BY ALL
