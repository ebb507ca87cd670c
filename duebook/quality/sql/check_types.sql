WITH lengths (column_name, longest) AS (
    VALUES ('vendor_id', 10), ('vendor_name', 200), ('category', 100), ('region', 10),
           ('platform', 100), ('invoice_id', 15), ('status', 20), ('invoice_type', 30),
           ('process_id', 15), ('approver_type', 50)
)
SELECT feed, record_id, column_name, if(longest IS NULL, 'unreadable', 'too_long') AS problem
FROM {{offered_values}} LEFT JOIN lengths USING (column_name)
WHERE NOT CASE
    WHEN longest IS NOT NULL THEN length(text) <= longest
    WHEN column_name = 'is_discounting_eligible' THEN text IN ('true', '1', 'false', '0')
    WHEN column_name = 'amount_usd'
        THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
             AND try_cast(text AS DECIMAL(15, 2)) IS NOT NULL
    WHEN column_name LIKE '%date'
        THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
             AND try_cast(text AS DATE) IS NOT NULL
    ELSE regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
END
