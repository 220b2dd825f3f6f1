SELECT transaction_date, store_id, product_id, product_name, category_id, unit_price,
       sum(quantity)::BIGINT AS total_quantity, sum(total_amount)::BIGINT AS total_amount,
       max(load_timestamp) AS load_timestamp
FROM sound_sales_lines JOIN products_at_load USING (product_id, load_timestamp)
GROUP BY ALL
