SELECT process_type, movement_date, product_id, store_id, sum(staged) AS staged_quantity,
       sum(earlier) AS already_in_stock
FROM (SELECT process_type, product_id, store_id, gold_day, price, max(day) AS movement_date, sum(delta) AS staged,
             sum(delta) FILTER (load_timestamp <= mark) AS earlier
      FROM (SELECT 'Daily Sales' AS process_type, product_id, store_id, transaction_date::VARCHAR AS gold_day,
                   unit_price AS price, transaction_date AS day, -quantity AS delta, load_timestamp
            FROM sales_silver
            UNION ALL
            SELECT 'Inbound Deliveries', product_id, store_id, shipment_date, unit_cost, processing_date,
                   quantity_shipped, load_timestamp
            FROM deliveries_silver)
      JOIN (SELECT process_type, max(last_updated_on) AS mark FROM process_watermarks GROUP BY 1) USING (process_type)
      GROUP BY 1, 2, 3, 4, 5
      HAVING bool_or(load_timestamp > mark) AND bool_or(load_timestamp <= mark))
GROUP BY ALL
