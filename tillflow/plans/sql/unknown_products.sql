SELECT product_id,
       CASE WHEN was_listed THEN 'DELETED'
            WHEN lookalike IS NOT NULL THEN 'MISTYPED' ELSE 'NEVER_LISTED' END AS status,
       if(status = 'MISTYPED', lookalike, NULL) AS intended_product_id,
       sales_rows, delivery_rows, order_rows, first_seen, last_seen
FROM (SELECT product_id, count(*) FILTER (feed = 's') AS sales_rows, count(*) FILTER (feed = 'd') AS delivery_rows,
             count(*) FILTER (feed = 'o') AS order_rows, min(load_timestamp) AS first_seen,
             max(load_timestamp) AS last_seen
      FROM (SELECT 's' AS feed, product_id, load_timestamp FROM sales_line_items
            UNION ALL SELECT 'd', product_id, load_timestamp FROM deliveries_bronze
            UNION ALL SELECT 'o', product_id, load_timestamp FROM orders_line_items)
      ANTI JOIN current_products USING (product_id)
      WHERE product_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT product_id, true AS was_listed FROM product_master_job) USING (product_id)
LEFT JOIN (SELECT translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy_id,
                  min(product_id) AS lookalike
           FROM current_products GROUP BY ALL)
       ON tidy_id = translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
