SELECT * FROM {{fact_slo_log}}
