WITH states AS (
    SELECT DISTINCT invoice_id, changed_at, change_id, platform,
           if(op = 'D', 'Deleted', status) AS state
    FROM invoice_changes
    WHERE state IS NOT NULL
), stays AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY invoice_id ORDER BY changed_at, change_id)
), moves AS (
    SELECT invoice_id, platform, state AS from_state, lead(state) OVER life AS to_state,
           (epoch_us(lead(changed_at) OVER life) - epoch_us(changed_at)) / 3600e6 AS hours
    FROM stays
    WINDOW life AS (PARTITION BY invoice_id ORDER BY changed_at, change_id)
)
SELECT platform, from_state, to_state, count(*) AS transition_count,
       count(DISTINCT invoice_id) AS invoice_count,
       avg(hours) AS avg_wait_hours, max(hours) AS max_wait_hours
FROM moves
WHERE to_state IS NOT NULL
GROUP BY ALL
