SELECT week_start, product_id, store_id, selling_price, start_at AS in_force_since
FROM (SELECT DISTINCT date_trunc('week', transaction_date)::DATE AS week_start FROM sales_bronze)
JOIN product_price_history_job ON start_at <= week_start AND week_start < coalesce(end_at, 'infinity')
