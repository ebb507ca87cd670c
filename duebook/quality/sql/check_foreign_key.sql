SELECT DISTINCT record_id, invoice_id, vendor_id, (
    SELECT min(offer.received_at)
    FROM {{offered_vendors}} offer
    WHERE offer.vendor_id = invoice_feed.vendor_id
) AS vendor_received_at
FROM invoice_feed ANTI JOIN dim_vendor USING (vendor_id)
WHERE vendor_id IS NOT NULL
