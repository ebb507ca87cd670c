SELECT exception_count, count(*) AS vendor_count, sum(invoice_count)::BIGINT AS invoice_count
FROM {{exceptions_by_vendor}}
GROUP BY exception_count
