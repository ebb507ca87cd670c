SELECT unnest(['csv', 'json']) AS file_format, fact_invoice.*,
       vendor_name, category, is_discounting_eligible
FROM fact_invoice LEFT JOIN dim_vendor USING (vendor_id)
