WITH taken AS (
    SELECT * FROM fact_invoice
    WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_usd IS NOT NULL
      AND status <> 'Rejected'
), entries (invoice_id, entry_type, vendor_id, entry_date, entry_usd) AS (
    SELECT invoice_id, 'invoice', vendor_id, invoice_date, amount_usd FROM taken
    UNION ALL
    SELECT invoice_id, 'payment', vendor_id, coalesce(paid_date, invoice_date), -amount_usd
    FROM taken
    WHERE status = 'Paid'
)
SELECT *, row_number() OVER account AS entry_number,
       (sum(entry_usd) OVER account)::DECIMAL(25, 2) AS balance_usd
FROM entries
WINDOW account AS (PARTITION BY vendor_id ORDER BY entry_date, entry_type = 'payment', invoice_id)
