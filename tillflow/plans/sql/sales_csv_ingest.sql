SELECT field[1] AS transaction_id, field[2] AS transaction_date_time, field[3] AS store_id,
       field[4] AS product_details_json, field[5] AS payment_method,
       CASE WHEN regexp_full_match(field[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(field[2], '%Y-%m-%d %H:%M:%S')::DATE END AS transaction_date,
       source_file, load_timestamp, processing_date
FROM csv_records WHERE feed = 'daily_sales'
