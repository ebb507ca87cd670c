-- One row per non-null value that any feed offers.
SELECT 'vendor_feed' AS feed, record_id, column_name, text
FROM {{offered_vendors}} UNPIVOT (text FOR column_name IN (
    vendor_id, vendor_name, category, region, payment_terms_days, is_discounting_eligible, platform
))
UNION ALL
SELECT DISTINCT 'invoice_feed', record_id, column_name, text
FROM invoice_feed UNPIVOT (text FOR column_name IN (
    invoice_id, vendor_id, platform, invoice_date, due_date, paid_date, amount_usd, status, region,
    invoice_type
))
UNION ALL
SELECT 'slo_feed', record_id, column_name, text
FROM {{offered_approvals}} UNPIVOT (text FOR column_name IN (
    process_id, region, platform, submitted_date, approved_date, days_to_approve, slo_target_days,
    approver_type
))
