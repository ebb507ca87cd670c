SELECT process_id, days_to_approve, slo_target_days, slo_met FROM {{fact_slo_log}}
