SELECT transaction_id, transaction_date_time, store_id, product_details_json, payment_method,
       first(source_file ORDER BY arrived_at, source_file) AS source_file, min(arrived_at) AS arrived_at,
       count(*) AS copies
FROM daily_sales GROUP BY ALL
