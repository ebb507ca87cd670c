WITH followed AS (
    SELECT platform, status = 'Paid' AND paid_date <= DATE '2024-06-30' AS paid,
           greatest(if(paid, paid_date, DATE '2024-06-30') - invoice_date, 0)::INTEGER AS days
    FROM fact_invoice
    WHERE invoice_date <= DATE '2024-06-30'
      AND if(status = 'Paid', paid_date IS NOT NULL, status <> 'Rejected')
), steps AS (
    SELECT DISTINCT platform, days,
           count(*) FILTER (paid) OVER (PARTITION BY platform, days) AS paid_count,
           count(*) OVER (PARTITION BY platform ORDER BY days DESC) AS waiting_count
    FROM followed
)
SELECT *, product((waiting_count - paid_count) / waiting_count)
              OVER (PARTITION BY platform ORDER BY days) AS unpaid_share
FROM steps
WHERE paid_count > 0
