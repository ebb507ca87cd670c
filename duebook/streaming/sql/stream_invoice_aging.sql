WITH owed AS (
    SELECT vendor_id, DATE '2024-09-30' - due_date AS age, coalesce(amount_usd, 0) AS usd
    FROM {{merge_invoice_changes}}
    WHERE status NOT IN ('Paid', 'Rejected')
)
SELECT vendor_id, count(*) AS invoice_count,
       sum(usd)::DECIMAL(25, 2) AS total_exposure_usd,
       sum(if(age BETWEEN 1 AND 30, usd, 0))::DECIMAL(25, 2) AS aged_0_30,
       sum(if(age BETWEEN 31 AND 60, usd, 0))::DECIMAL(25, 2) AS aged_31_60,
       sum(if(age BETWEEN 61 AND 90, usd, 0))::DECIMAL(25, 2) AS aged_61_90,
       sum(if(age >= 91, usd, 0))::DECIMAL(25, 2) AS aged_90_plus
FROM owed
GROUP BY vendor_id
