WITH controls (report, row_count, control_total) AS (
    SELECT 'invoice_aging', count(*), sum(total_exposure_usd) FROM {{invoice_aging}}
    UNION ALL
    SELECT 'slo_compliance', count(*), sum(slo_met_count)::BIGINT FROM {{slo_compliance}}
    UNION ALL
    SELECT 'monthly_volume_change', count(*), sum(total_amount) FROM {{monthly_volume_change}}
    UNION ALL
    SELECT 'vendor_spend_concentration', count(*), sum(potential_2pct_saving)
    FROM {{vendor_spend_concentration}}
    UNION ALL
    SELECT 'platform_exception_rate', count(*), sum(overdue_count)::BIGINT
    FROM {{platform_exception_rate}}
    UNION ALL
    SELECT 'slo_breach_breakdown', count(*), sum(breach_count)::BIGINT FROM {{slo_breach_breakdown}}
    UNION ALL
    SELECT 'cumulative_spend', count(*), sum(cumulative_spend_ytd) FROM {{cumulative_spend}}
    UNION ALL
    SELECT 'payment_behaviour', count(*), sum(payment_count)::BIGINT FROM {{payment_behaviour}}
)
SELECT report, row_count, coalesce(control_total, 0)::DECIMAL(35, 2) AS control_total FROM controls
