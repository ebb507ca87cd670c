WITH late AS (
    SELECT vendor_id, amount_usd, status = 'Paid' AS paid,
           if(paid, paid_date, DATE '2024-06-30') - due_date AS days,
           0.0005 * days * amount_usd AS fee
    FROM fact_invoice
    WHERE status <> 'Rejected' AND amount_usd > 0 AND days > 0
)
SELECT vendor_id,
       count(*) FILTER (NOT paid) AS overdue_count,
       sum(if(paid, 0, amount_usd))::DECIMAL(25, 2) AS overdue_usd,
       round(sum(if(paid, 0, fee)), 2)::DECIMAL(25, 2) AS accruing_fee_usd,
       count(*) FILTER (paid) AS paid_late_count,
       round(sum(if(paid, fee, 0)), 2)::DECIMAL(25, 2) AS past_fee_usd
FROM late
GROUP BY vendor_id
