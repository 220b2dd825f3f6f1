SELECT transaction_id, transaction_date_time, transaction_date, store_id, product_id, product_name, category_id,
       department_id, description, unit_of_measure, quantity, unit_price, total_amount, payment_method, source_file,
       load_timestamp, processing_date
FROM sound_sales_lines JOIN current_products USING (product_id)
