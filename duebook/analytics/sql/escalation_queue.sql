WITH owed AS (
    SELECT invoice_id, vendor_id, status, amount_usd,
           (DATE '2024-06-30' - due_date)::INTEGER AS days_overdue,
           coalesce(sum(amount_usd) OVER (PARTITION BY vendor_id), 0)::DECIMAL(25, 2)
               AS vendor_exposure_usd
    FROM {{open_invoices}}
)
SELECT *, row_number() OVER (
    ORDER BY status = 'Pending' DESC, vendor_exposure_usd DESC, days_overdue DESC, invoice_id
) AS queue_position
FROM owed
WHERE days_overdue > 0
