WITH versions AS (
    SELECT vendor_id, changed_at, if(op = 'D', NULL, payment_terms_days) AS days
    FROM vendor_changes
    QUALIFY row_number() OVER (PARTITION BY vendor_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT DISTINCT entry.change_id, entry.invoice_id, entry.vendor_id,
       if(versions.changed_at IS NULL, payment_terms_days, versions.days) AS terms_days,
       (due_date - invoice_date)::INTEGER AS granted_days,
       coalesce(['shorter', 'equal', 'longer'][2 + sign(granted_days::BIGINT - terms_days)],
                'unknown') AS verdict
FROM invoice_changes entry
ASOF LEFT JOIN versions
    ON versions.vendor_id = entry.vendor_id AND versions.changed_at <= entry.changed_at
LEFT JOIN dim_vendor ON dim_vendor.vendor_id = entry.vendor_id
WHERE op = 'I'
