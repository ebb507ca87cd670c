-- Each distinct record of the approval feed, with the text that it offers for each column.
SELECT record_id, body, body IS NULL AS malformed,
       body ->> 'process_id' AS process_id,
       body ->> 'region' AS region,
       body ->> 'platform' AS platform,
       body ->> 'submitted_date' AS submitted_date,
       body ->> 'approved_date' AS approved_date,
       body ->> 'days_to_approve' AS days_to_approve,
       if(NOT json_exists(body, 'slo_target_days'), '7', body ->> 'slo_target_days')
           AS slo_target_days,
       body ->> 'approver_type' AS approver_type
FROM (
    SELECT DISTINCT record_id,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
    FROM slo_feed
)
