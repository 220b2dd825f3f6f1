SELECT supplier_id, week_start, coalesce(sum(ordered), 0)::BIGINT AS ordered_quantity,
       coalesce(sum(delivered), 0) AS delivered_quantity,
       sum(least(coalesce(ordered, 0), coalesce(delivered, 0))) AS filled_quantity,
       filled_quantity / nullif(ordered_quantity, 0) AS fill_rate
FROM (SELECT supplier_id, store_id, product_id, date_trunc('week', expected_delivery_date)::DATE AS week_start,
             sum(recommended_quantity) AS ordered
      FROM orders_silver GROUP BY ALL)
FULL JOIN (SELECT supplier_id, store_id, product_id, date_trunc('week', shipment_day)::DATE AS week_start,
                  sum(quantity_shipped) AS delivered
           FROM dated_deliveries
           WHERE shipment_day IS NOT NULL GROUP BY ALL) USING (supplier_id, store_id, product_id, week_start)
GROUP BY 1, 2
