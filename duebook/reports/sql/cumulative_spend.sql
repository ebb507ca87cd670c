WITH quarters AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS quarter, region,
           sum(amount_usd)::DECIMAL(25, 2) AS quarterly_spend
    FROM fact_invoice
    WHERE status = 'Paid'
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(earlier.quarterly_spend)
    FROM quarters earlier
    WHERE earlier.region IS NOT DISTINCT FROM this.region
      AND (earlier.quarter IS NULL OR earlier.quarter <= this.quarter)
)::DECIMAL(35, 2) AS cumulative_spend_ytd
FROM quarters this
