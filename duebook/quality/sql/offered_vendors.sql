-- Each distinct record of the vendor feed, with the text that it offers for each column.
SELECT record_id, received_at, body, body IS NULL AS malformed,
       body ->> 'vendor_id' AS vendor_id,
       body ->> 'vendor_name' AS vendor_name,
       body ->> 'category' AS category,
       body ->> 'region' AS region,
       body ->> 'payment_terms_days' AS payment_terms_days,
       if(NOT json_exists(body, 'is_discounting_eligible'), 'false',
          body ->> 'is_discounting_eligible') AS is_discounting_eligible,
       body ->> 'platform' AS platform
FROM (
    SELECT DISTINCT record_id, received_at,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
    FROM vendor_feed
)
