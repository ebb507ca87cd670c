WITH windowed AS (
    SELECT DISTINCT change_id, platform, status,
           changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM invoice_changes
    WHERE op <> 'D'
)
SELECT window_start, platform, count(*) AS change_count,
       count(*) FILTER (status = 'Disputed') AS disputed_count,
       count(*) FILTER (status = 'Rejected') AS rejected_count,
       round(1000 * (disputed_count + rejected_count) / change_count) / 10 AS exception_rate_pct
FROM windowed
GROUP BY window_start, platform
