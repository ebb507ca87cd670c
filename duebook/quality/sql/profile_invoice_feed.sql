WITH cells AS (
    SELECT platform, column_name, text,
           count(text) OVER (PARTITION BY platform, column_name, text) AS frequency
    FROM (SELECT DISTINCT * FROM invoice_feed) UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        invoice_id, vendor_id, invoice_date, due_date, paid_date, amount_usd, status, region,
        invoice_type
    ))
)
SELECT platform, column_name,
       count(*) AS record_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value,
       max(frequency) AS top_count
FROM cells
GROUP BY ALL
