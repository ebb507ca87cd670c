SELECT invoice_id, vendor_id, amount_usd,
       lag(invoice_id) OVER entered AS previous_invoice_id,
       (invoice_date - lag(invoice_date) OVER entered)::INTEGER AS days_apart,
       row_number() OVER entered - 1 - count(*) OVER long_before AS earlier_match_count,
       (status = 'Paid' AND lag(status) OVER entered = 'Paid') IS TRUE AS both_paid
FROM fact_invoice
WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_usd > 0
  AND status IS DISTINCT FROM 'Rejected'
WINDOW entered AS (PARTITION BY vendor_id, amount_usd ORDER BY invoice_date, invoice_id),
       long_before AS (PARTITION BY vendor_id, amount_usd ORDER BY invoice_date - DATE '1970-01-01'
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 8 PRECEDING)
QUALIFY days_apart <= 7
