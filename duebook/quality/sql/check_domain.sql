SELECT feed, record_id, column_name, text AS bad_value
FROM {{offered_values}}
WHERE NOT CASE column_name
    WHEN 'region' THEN text IN ('APAC', 'EMEA', 'AMER')
    WHEN 'platform' THEN text IN ('SAP Ariba', 'Coupa', 'Tungsten Network', 'Legacy ERP', 'Other')
    WHEN 'status' THEN text IN ('Paid', 'Approved', 'Pending', 'Disputed', 'Rejected')
    WHEN 'approver_type' THEN text IN ('Manager', 'Director', 'VP', 'MD')
END
