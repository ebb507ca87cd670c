-- Each distinct record of the invoice feed, with its values cast where they can be.
SELECT DISTINCT * EXCLUDE (received_at) REPLACE (
    try_cast(invoice_date AS DATE) AS invoice_date,
    try_cast(due_date AS DATE) AS due_date,
    try_cast(paid_date AS DATE) AS paid_date,
    try_cast(amount_usd AS DECIMAL(15, 2)) AS amount_usd
)
FROM invoice_feed
