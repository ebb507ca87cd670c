WITH counted AS (
    SELECT date_trunc('month', submitted_date)::DATE AS month,
           [region, platform, approver_type] AS segment,
           count(*) AS n, avg(slo_met::INTEGER) AS rate
    FROM {{fact_slo_log}}
    WHERE submitted_date IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month) AS share,
           dense_rank() OVER (ORDER BY month) AS step
    FROM counted
)
SELECT steps.month,
       coalesce(this.segment, prior.segment)[1] AS region,
       coalesce(this.segment, prior.segment)[2] AS platform,
       coalesce(this.segment, prior.segment)[3] AS approver_type,
       coalesce(this.n, 0) AS process_count,
       coalesce(prior.n, 0) AS prev_process_count,
       100 * (coalesce(this.share, 0) - coalesce(prior.share, 0)) * coalesce(prior.rate, this.rate)
           AS mix_points,
       coalesce(100 * this.share * (this.rate - prior.rate), 0) AS rate_points
FROM cells this
FULL JOIN cells prior ON prior.segment = this.segment AND prior.step + 1 = this.step
JOIN (SELECT DISTINCT step, month FROM cells WHERE step > 1) steps
    ON steps.step = coalesce(this.step, prior.step + 1)
