SELECT store_id, product_id, coalesce(shipped, 0) AS delivered, coalesce(units, 0)::BIGINT AS sold,
       round(delivered - sold, 6) AS on_hand, greatest(last_delivery, last_sale) AS last_load_timestamp
FROM (SELECT store_id, product_id, sum(quantity_shipped) AS shipped, max(load_timestamp) AS last_delivery
      FROM deliveries_silver GROUP BY ALL)
FULL JOIN (SELECT store_id, product_id, sum(quantity) AS units, max(load_timestamp) AS last_sale
           FROM sales_silver GROUP BY ALL) USING (store_id, product_id)
