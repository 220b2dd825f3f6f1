SELECT transaction_id, transaction_date_time, transaction_date, store_id, product_id, quantity, unit_price,
       total_amount, payment_method, source_file, load_timestamp, processing_date
FROM sales_basket_lines
