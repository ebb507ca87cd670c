SELECT *, rank() OVER (ORDER BY exposure_usd DESC NULLS LAST) AS exposure_rank
FROM {{exposure_by_vendor}}
