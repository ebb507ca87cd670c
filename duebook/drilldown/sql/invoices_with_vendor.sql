SELECT invoice_id, vendor_id, amount_usd, fact_invoice.region, vendor_name,
       dim_vendor.region AS vendor_region
FROM fact_invoice JOIN dim_vendor USING (vendor_id)
