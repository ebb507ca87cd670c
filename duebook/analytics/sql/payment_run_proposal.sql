WITH candidates AS (
    SELECT fact_invoice.region, invoice_id, vendor_id, due_date,
           is_discounting_eligible AND invoice_date >= DATE '2024-06-21' AS discounted,
           if(discounted, round(amount_usd * 0.02, 2), 0)::DECIMAL(15, 2) AS discount_usd,
           (amount_usd - discount_usd)::DECIMAL(15, 2) AS pay_usd
    FROM fact_invoice JOIN dim_vendor USING (vendor_id)
    WHERE status = 'Approved' AND amount_usd > 0 AND (invoice_date > DATE '2024-07-01') IS NOT TRUE
      AND (discounted OR due_date IS NULL OR due_date <= DATE '2024-07-07')
), ordered AS (
    SELECT * EXCLUDE (discounted), row_number() OVER priority AS run_position,
           (sum(pay_usd) OVER priority)::DECIMAL(25, 2) AS running_usd
    FROM candidates
    WINDOW priority AS (
        PARTITION BY region ORDER BY discount_usd > 0 DESC, due_date NULLS FIRST, invoice_id
    )
)
SELECT *, (running_usd <= (
    SELECT sum(available_usd)
    FROM cash_lines
    WHERE cash_lines.region IS NOT DISTINCT FROM ordered.region
      AND cash_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-07'
)) IS TRUE AS is_funded
FROM ordered
