SELECT order_date, supplier_id, expected_delivery_date, count(DISTINCT store_id) AS total_stores,
       count(DISTINCT product_id) AS total_items, sum(recommended_quantity)::BIGINT AS total_quantity,
       sum(total_cost) AS total_order_value, count(*) FILTER (lower(priority) = 'critical') AS critical_items
FROM orders_silver GROUP BY ALL
