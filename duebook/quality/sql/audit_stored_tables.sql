-- The logs' keys are never null and a merge leaves one row per key, so only these rules can break.
WITH vendors AS (
    SELECT * FROM (SELECT * FROM dim_vendor UNION ALL BY NAME SELECT * FROM vendor_changes)
    QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
        PARTITION BY vendor_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
), cells AS (
    SELECT table_name, key_value, column_name, bad_value
    FROM (SELECT *, 'dim_vendor' AS table_name, vendor_id AS key_value FROM vendors)
    UNPIVOT INCLUDE NULLS (
        bad_value FOR column_name IN (vendor_id, vendor_name, category, region, platform)
    )
    UNION ALL
    SELECT table_name, key_value, column_name, bad_value
    FROM (
        SELECT *, 'fact_invoice' AS table_name, invoice_id AS key_value
        FROM {{merge_invoice_changes}}
    )
    UNPIVOT (
        bad_value FOR column_name IN (invoice_id, vendor_id, platform, status, region, invoice_type)
    )
), judged AS (
    SELECT *, unnest([
        if(column_name = 'vendor_name' AND bad_value IS NULL, 'not_null', NULL),
        if(column_name = 'vendor_id' AND bad_value NOT IN (SELECT vendor_id FROM vendors),
           'foreign_key', NULL),
        if(CASE column_name
               WHEN 'region' THEN bad_value NOT IN ('APAC', 'EMEA', 'AMER')
               WHEN 'platform' THEN
                   bad_value NOT IN ('SAP Ariba', 'Coupa', 'Tungsten Network', 'Legacy ERP', 'Other')
               WHEN 'status' THEN
                   bad_value NOT IN ('Paid', 'Approved', 'Pending', 'Disputed', 'Rejected')
           END, 'domain', NULL),
        if(length(bad_value) > MAP {
               'vendor_id': 10, 'vendor_name': 200, 'category': 100, 'region': 10, 'platform': 100,
               'invoice_id': 15, 'status': 20, 'invoice_type': 30
           }[column_name], 'too_long', NULL)
    ]) AS rule
    FROM cells
)
SELECT table_name, key_value, column_name, rule, bad_value FROM judged WHERE rule IS NOT NULL
