SELECT vendor_id, max(invoice_date) AS last_invoice_date,
       (coalesce(sum(amount_usd), 0) / 3)::DECIMAL(25, 2) AS accrual_usd
FROM fact_invoice
WHERE invoice_type = 'Recurring' AND status <> 'Rejected' AND vendor_id IS NOT NULL
  AND invoice_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'
GROUP BY vendor_id
HAVING list_sort(list(DISTINCT month(invoice_date))) = [3, 4, 5]
