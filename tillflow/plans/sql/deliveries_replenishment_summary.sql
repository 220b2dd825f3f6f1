SELECT store_id, product_id, count(DISTINCT receipt_id) AS delivery_count, sum(quantity_shipped) AS delivered_quantity,
       sum(total_cost) AS total_delivery_cost, min(load_timestamp) AS first_load_timestamp,
       max(shipment_day) AS last_shipment_date, nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM (SELECT *, shipment_day - lag(shipment_day) OVER (PARTITION BY store_id, product_id ORDER BY shipment_day) AS gap
      FROM dated_deliveries)
GROUP BY ALL
