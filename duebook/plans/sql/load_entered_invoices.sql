WITH entered AS (
    SELECT DISTINCT change_id AS record_id, * EXCLUDE (change_id, op, changed_at, received_at)
    FROM invoice_changes
    WHERE op = 'I'
), judged AS (
    SELECT record_id, concat_ws(',',
        if(platform NOT IN ('SAP Ariba', 'Coupa', 'Tungsten Network', 'Legacy ERP', 'Other')
           OR status NOT IN ('Paid', 'Approved', 'Pending', 'Disputed', 'Rejected')
           OR region NOT IN ('APAC', 'EMEA', 'AMER'), 'domain', NULL),
        if(count(*) OVER (PARTITION BY invoice_id) > 1, 'duplicate_key', NULL),
        if(vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM dim_vendor),
           'foreign_key', NULL),
        if(invoice_id IN (SELECT invoice_id FROM fact_invoice), 'stored_key', NULL),
        if(length(invoice_id) > 15 OR length(vendor_id) > 10 OR length(platform) > 100
           OR length(status) > 20 OR length(region) > 10 OR length(invoice_type) > 30, 'type', NULL)
    ) AS violations
    FROM entered
)
SELECT judged.*, entered.* EXCLUDE (record_id)
FROM judged LEFT JOIN entered ON entered.record_id = if(violations = '', judged.record_id, NULL)
