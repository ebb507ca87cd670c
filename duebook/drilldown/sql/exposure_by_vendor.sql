SELECT vendor_id, total_exposure_usd AS exposure_usd FROM {{invoice_aging}}
