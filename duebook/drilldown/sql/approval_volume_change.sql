SELECT *, lag(process_count) OVER (PARTITION BY approver_type ORDER BY month NULLS FIRST)
    AS prev_process_count
FROM {{approvals_by_month}}
