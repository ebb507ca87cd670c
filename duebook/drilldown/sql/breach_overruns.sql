SELECT process_id, days_to_approve::BIGINT - slo_target_days AS days_over,
       round(1000 * days_over / nullif(slo_target_days, 0)) / 10 + 0 AS overrun_pct
FROM {{fact_slo_log}}
WHERE NOT slo_met
