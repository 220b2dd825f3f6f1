SELECT transaction_id, transaction_date_time, store_id, product_details_json, payment_method,
       CASE WHEN regexp_full_match(transaction_date_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(transaction_date_time, '%Y-%m-%d %H:%M:%S')::DATE END AS transaction_date,
       source_file,
       timezone('Europe/London', timezone('UTC', arrived_at)) AS load_timestamp,
       load_timestamp::DATE AS processing_date
FROM daily_sales
