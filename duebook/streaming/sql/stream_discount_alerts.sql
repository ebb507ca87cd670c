SELECT DISTINCT change_id, invoice_id, vendor_id, invoice_date + 10 AS pay_by_date,
       (pay_by_date - changed_at::DATE)::INTEGER AS days_left,
       round(amount_usd * 0.02, 2)::DECIMAL(15, 2) AS saving_usd
FROM invoice_changes JOIN dim_vendor USING (vendor_id)
WHERE op <> 'D' AND status = 'Approved' AND amount_usd > 0 AND is_discounting_eligible
  AND days_left >= 0
