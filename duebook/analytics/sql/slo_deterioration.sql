WITH months AS (
    SELECT region, month, slo_compliance_pct AS compliance_pct, lag(month) OVER past AS prev_month,
           lag(slo_compliance_pct) OVER past AS prev_compliance_pct,
           round(prev_compliance_pct - compliance_pct, 1) AS drop_points
    FROM {{slo_compliance}}
    WHERE month IS NOT NULL
    WINDOW past AS (PARTITION BY region ORDER BY month)
), streaks AS (
    SELECT *, count(*) FILTER (drop_points <= 0) OVER (PARTITION BY region ORDER BY month) AS streak
    FROM months
)
SELECT * EXCLUDE (streak),
       row_number() OVER (PARTITION BY region, streak ORDER BY month) AS falling_months
FROM streaks
WHERE drop_points > 0
