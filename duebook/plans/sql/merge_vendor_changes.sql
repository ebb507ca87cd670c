WITH judged AS (
    SELECT DISTINCT *,
           if(op = 'D', vendor_id IN (SELECT vendor_id FROM fact_invoice), vendor_name IS NULL)
               IS TRUE AS refused
    FROM vendor_changes
), versions AS (
    SELECT * FROM dim_vendor UNION ALL BY NAME SELECT * FROM judged WHERE NOT refused
)
SELECT * EXCLUDE (change_id, op, changed_at, received_at, refused),
       (SELECT count(*) FROM judged WHERE refused AND vendor_id = versions.vendor_id)
           AS refused_count
FROM versions
QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
    PARTITION BY vendor_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
