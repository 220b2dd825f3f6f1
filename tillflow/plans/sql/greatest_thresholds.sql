SELECT product_id, store_id, max(threshold_quantity) AS threshold_quantity FROM safety_thresholds GROUP BY ALL
