SELECT product_id, store_id, selling_price FROM product_price_history_job WHERE end_at IS NULL
