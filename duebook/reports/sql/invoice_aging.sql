WITH owed AS (
    SELECT vendor_id, amount_usd, least(ceil((DATE '2024-06-30' - due_date) / 30), 4) AS band,
           due_date IS NOT NULL AS dated
    FROM fact_invoice
    WHERE status <> 'Paid' AND status <> 'Rejected'
)
SELECT vendor_id,
       count(*) AS invoice_count,
       sum(amount_usd)::DECIMAL(25, 2) AS total_exposure_usd,
       sum(if(dated AND band = 1, amount_usd, 0))::DECIMAL(25, 2) AS aged_0_30,
       sum(if(dated AND band = 2, amount_usd, 0))::DECIMAL(25, 2) AS aged_31_60,
       sum(if(dated AND band = 3, amount_usd, 0))::DECIMAL(25, 2) AS aged_61_90,
       sum(if(dated AND band = 4, amount_usd, 0))::DECIMAL(25, 2) AS aged_90_plus
FROM owed
GROUP BY ALL
