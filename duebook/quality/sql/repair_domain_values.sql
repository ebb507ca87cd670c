WITH spellings (column_name, variant) AS (
    SELECT 'region', unnest(['APAC', 'EMEA', 'AMER', 'ASIA'])
    UNION ALL
    SELECT 'platform', unnest(['SAP Ariba', 'Coupa', 'Tungsten Network', 'Legacy ERP', 'Other'])
    UNION ALL
    SELECT 'status', unnest(['Paid', 'Approved', 'Pending', 'Disputed', 'Rejected'])
), mended AS (
    SELECT record_id, bad.column_name AS name, replace(variant, 'ASIA', 'APAC') AS better
    FROM {{check_domain}} bad
    LEFT JOIN spellings
        ON spellings.column_name = bad.column_name
       AND regexp_full_match(bad_value, '[ -~]*')
       AND lower(variant) = lower(regexp_replace(trim(bad_value, ' '), ' +', ' ', 'g'))
    WHERE feed = 'invoice_feed'
)
SELECT record_id,
       coalesce(max(better) FILTER (name = 'platform'), max(platform)) AS platform,
       coalesce(max(better) FILTER (name = 'status'), max(status)) AS status,
       coalesce(max(better) FILTER (name = 'region'), max(region)) AS region,
       count(better)::INTEGER AS repaired_count,
       (count(*) - count(better))::INTEGER AS unrepaired_count
FROM mended JOIN (SELECT DISTINCT * FROM invoice_feed) USING (record_id)
GROUP BY record_id
