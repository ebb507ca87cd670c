WITH used AS (
    SELECT unnest([invoice_date, due_date, paid_date]) AS day FROM fact_invoice
    UNION ALL
    SELECT unnest([submitted_date, approved_date]) FROM fact_slo_log
), days AS (
    SELECT unnest(generate_series(
        make_date(year(min(day)), 1, 1), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date_key
    FROM used
)
SELECT date_key, year(date_key)::INTEGER AS year, quarter(date_key)::INTEGER AS quarter,
       month(date_key)::INTEGER AS month, monthname(date_key) AS month_name,
       weekofyear(date_key)::INTEGER AS week_of_year, day(date_key + 1) = 1 AS is_month_end
FROM days
