WITH offered AS (
    SELECT 'vendor_feed' AS feed, record_id, vendor_id AS key_value,
           vendor_id IN (SELECT vendor_id FROM dim_vendor) AS taken
    FROM {{offered_vendors}} WHERE NOT malformed
    UNION
    SELECT 'invoice_feed', record_id, invoice_id,
           invoice_id IN (SELECT invoice_id FROM fact_invoice)
    FROM invoice_feed
    UNION
    SELECT 'slo_feed', record_id, process_id, process_id IN (SELECT process_id FROM fact_slo_log)
    FROM {{offered_approvals}} WHERE NOT malformed
)
SELECT feed, record_id, key_value,
       count(key_value) OVER (PARTITION BY feed, key_value) AS sharing_count,
       taken IS TRUE AS is_stored
FROM offered
QUALIFY sharing_count <> 1 OR is_stored
