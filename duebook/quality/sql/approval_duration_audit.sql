WITH durations AS (
    SELECT *, (approved_date - submitted_date)::INTEGER AS calendar_days FROM fact_slo_log
)
SELECT process_id,
       CASE WHEN calendar_days < 0 OR days_to_approve < 0 THEN 'negative'
            WHEN days_to_approve IS NULL THEN 'missing_duration'
            WHEN calendar_days IS NULL THEN 'missing_dates'
            ELSE 'mismatch' END AS finding,
       days_to_approve, calendar_days,
       ((days_to_approve <= slo_target_days) IS TRUE)
           <> ((calendar_days <= slo_target_days) IS TRUE)
           AS verdict_differs
FROM durations
WHERE calendar_days < 0 OR calendar_days IS DISTINCT FROM days_to_approve
