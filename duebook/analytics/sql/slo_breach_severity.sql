SELECT region, date_trunc('month', submitted_date)::DATE AS month,
       count(*) AS breach_count,
       count(*) FILTER (days_to_approve BETWEEN 8 AND 14) AS marginal_count,
       count(*) FILTER (days_to_approve >= 15) AS severe_count,
       count(*) FILTER (days_to_approve <= 7) AS short_count,
       count(*) - count(days_to_approve) AS unknown_count,
       round(1000 * severe_count / breach_count) / 10 AS severe_pct
FROM {{fact_slo_log}}
WHERE NOT slo_met
GROUP BY 1, 2
