WITH versions AS (
    SELECT invoice_id, status, 'stored' AS op FROM fact_invoice
    UNION BY NAME
    SELECT invoice_id, status, op, changed_at, change_id FROM invoice_changes
), marked AS (
    SELECT *, row_number() OVER life AS place, lead(changed_at) OVER life AS replaced_at,
           lag(op, 1, 'D') OVER life = 'D' OR lag(status) OVER life IS DISTINCT FROM status
               AS starts
    FROM versions
    WINDOW life AS (PARTITION BY invoice_id ORDER BY changed_at NULLS FIRST, change_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY invoice_id ORDER BY place) AS period_number
    FROM marked
    WHERE op <> 'D'
)
SELECT invoice_id, period_number, status,
       first(changed_at ORDER BY place) AS valid_from,
       last(replaced_at ORDER BY place) AS valid_to,
       valid_to IS NULL AS is_current
FROM numbered
GROUP BY invoice_id, period_number, status
