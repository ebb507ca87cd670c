WITH rejected AS MATERIALIZED (
    SELECT record_id, string_agg(rule, ',' ORDER BY rule) AS violations
    FROM {{broken_rules}}
    WHERE feed = 'invoice_feed'
    GROUP BY record_id
)
SELECT record_id, '' AS violations, * EXCLUDE (record_id, batch_id)
FROM {{typed_invoice_records}} ANTI JOIN rejected USING (record_id)
UNION ALL BY NAME
SELECT * FROM rejected
