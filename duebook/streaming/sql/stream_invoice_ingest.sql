SELECT invoice_id, * EXCLUDE (invoice_id, batch_id)
FROM {{typed_invoice_records}}
WHERE record_id NOT IN (
    SELECT record_id FROM {{broken_rules}} WHERE feed = 'invoice_feed' AND rule <> 'duplicate_key'
)
QUALIFY record_id = min(record_id) OVER (PARTITION BY invoice_id)
