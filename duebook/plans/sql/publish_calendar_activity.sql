WITH days AS (
    SELECT day::DATE AS day, date_trunc('week', day)::DATE AS week_start
    FROM generate_series(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS series (day)
), weeks AS (
    SELECT week_start, weekofyear(week_start)::INTEGER AS week_of_year,
           count(*)::INTEGER AS day_count, bool_or(day = last_day(day)) AS has_month_end
    FROM days
    GROUP BY week_start
    UNION ALL
    SELECT NULL, NULL, 0, NULL
), events (event, day, usd) AS (
    SELECT 'invoiced', invoice_date, amount_usd FROM fact_invoice
    UNION ALL SELECT 'due', due_date, amount_usd FROM fact_invoice
    UNION ALL SELECT 'paid', paid_date, amount_usd FROM fact_invoice WHERE status = 'Paid'
    UNION ALL SELECT 'submitted', submitted_date, NULL FROM fact_slo_log
    UNION ALL SELECT 'approved', approved_date, NULL FROM fact_slo_log
)
SELECT weeks.*,
       count(*) FILTER (event = 'invoiced') AS invoiced_count,
       coalesce(sum(usd) FILTER (event = 'invoiced'), 0)::DECIMAL(25, 2) AS invoiced_usd,
       count(*) FILTER (event = 'due') AS due_count,
       coalesce(sum(usd) FILTER (event = 'due'), 0)::DECIMAL(25, 2) AS due_usd,
       count(*) FILTER (event = 'paid') AS paid_count,
       coalesce(sum(usd) FILTER (event = 'paid'), 0)::DECIMAL(25, 2) AS paid_usd,
       count(*) FILTER (event = 'submitted') AS submitted_count,
       count(*) FILTER (event = 'approved') AS approved_count
FROM weeks
LEFT JOIN (SELECT * FROM events LEFT JOIN days USING (day)) AS dated
    ON dated.week_start IS NOT DISTINCT FROM weeks.week_start
GROUP BY ALL
