WITH required AS (
    SELECT 'vendor_feed' AS feed, record_id, body, unnest(['vendor_id', 'vendor_name']) AS name
    FROM {{offered_vendors}}
    UNION ALL
    SELECT 'slo_feed', record_id, body, 'process_id' FROM {{offered_approvals}}
)
SELECT feed, record_id, name AS column_name,
       CASE WHEN body IS NULL THEN 'malformed' WHEN json_exists(body, name) THEN 'null'
            ELSE 'omitted' END AS reason
FROM required
WHERE (body ->> name) IS NULL
UNION
SELECT 'invoice_feed', record_id, 'invoice_id', 'null' FROM invoice_feed WHERE invoice_id IS NULL
