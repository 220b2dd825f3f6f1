SELECT transaction_id, transaction_date, store_id, product_id, product_name, category_id, quantity, unit_price,
       total_amount, source_file, load_timestamp
FROM sales_silver ANTI JOIN products_at_load USING (product_id, load_timestamp)
