-- The product row that was current at each moment when a line of that product was loaded.
SELECT loads.product_id, load_timestamp, product_name, category_id
FROM (SELECT product_id, load_timestamp FROM sales_line_items
      UNION SELECT product_id, load_timestamp FROM deliveries_bronze) loads
JOIN product_updates u ON u.product_id = loads.product_id AND ingested_at <= load_timestamp AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loads.product_id, load_timestamp ORDER BY start_date DESC, ingested_at DESC) = 1
    AND lower(delete_flag) IS DISTINCT FROM 'true'
