WITH ends AS (
    SELECT last_day(DATE '2021-01-01' + to_months(range::INTEGER)) AS month_end FROM range(42)
), outstanding AS (
    SELECT month_end, vendor_id, month_end - due_date AS age, coalesce(amount_usd, 0) AS usd
    FROM fact_invoice JOIN ends ON invoice_date <= month_end
    WHERE status NOT IN ('Paid', 'Rejected') OR (status = 'Paid' AND paid_date > month_end)
)
SELECT month_end, vendor_id, count(*) AS invoice_count,
       sum(usd)::DECIMAL(25, 2) AS total_exposure_usd,
       sum(if(age BETWEEN 1 AND 30, usd, 0))::DECIMAL(25, 2) AS aged_0_30,
       sum(if(age BETWEEN 31 AND 60, usd, 0))::DECIMAL(25, 2) AS aged_31_60,
       sum(if(age BETWEEN 61 AND 90, usd, 0))::DECIMAL(25, 2) AS aged_61_90,
       sum(if(age >= 91, usd, 0))::DECIMAL(25, 2) AS aged_90_plus
FROM outstanding
GROUP BY ALL
