SELECT * EXCLUDE (change_id, op, changed_at, received_at)
FROM (SELECT * FROM fact_invoice UNION ALL BY NAME SELECT * FROM invoice_changes)
QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
    PARTITION BY invoice_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
