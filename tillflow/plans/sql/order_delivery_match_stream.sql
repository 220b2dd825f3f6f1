SELECT *, CASE WHEN first_shipment_date IS NULL THEN 'MISSING'
               WHEN first_shipment_date <= expected_delivery_date THEN 'ON_TIME' ELSE 'LATE' END AS status
FROM (SELECT *, (SELECT min(shipment_day) FROM dated_deliveries d
                 WHERE d.supplier_id = o.supplier_id AND d.store_id = o.store_id AND d.product_id = o.product_id
                   AND shipment_day BETWEEN o.order_date AND o.expected_delivery_date + 7) AS first_shipment_date
      FROM (SELECT order_id, order_date, expected_delivery_date, supplier_id, store_id, product_id,
                   sum(recommended_quantity)::BIGINT AS ordered_quantity
            FROM orders_silver GROUP BY ALL) o)
