-- One row per feed, record and rule that the record breaks.
SELECT feed, record_id, 'domain' AS rule FROM {{check_domain}}
UNION
SELECT feed, record_id, 'type' FROM {{check_types}}
UNION
SELECT feed, record_id, if(reason = 'malformed', reason, 'not_null') FROM {{check_not_null}}
UNION
SELECT 'invoice_feed', record_id, 'foreign_key' FROM {{check_foreign_key}}
UNION
SELECT feed, record_id,
       unnest(if(sharing_count > 1, ['duplicate_key'], []) || if(is_stored, ['stored_key'], []))
FROM {{check_primary_key}}
