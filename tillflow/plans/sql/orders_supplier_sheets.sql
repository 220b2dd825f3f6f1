SELECT supplier_id, order_date,
       (row_number() OVER (sheet ORDER BY expected_delivery_date, store_id, product_id))::INTEGER AS entry_number,
       expected_delivery_date, store_id, product_id, quantity, entry_value,
       count(*) OVER sheet AS sheet_entries, sum(entry_value) OVER sheet AS sheet_value
FROM (SELECT supplier_id, order_date, expected_delivery_date, store_id, product_id,
             sum(recommended_quantity)::BIGINT AS quantity, sum(coalesce(total_cost, 0)) AS entry_value
      FROM orders_silver GROUP BY ALL)
WINDOW sheet AS (PARTITION BY supplier_id, order_date)
