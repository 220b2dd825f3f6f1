SELECT order_id, generated_date_time, order_date, line.store_id, line.product_id, line.product_name, line.category_id,
       line.unit_of_measure, line.supplier_id, line.store_inventory, line.forecasted_demand, line.forecast_confidence,
       line.recommended_quantity, line.unit_cost, line.total_cost, line.priority, line.historical_metrics,
       line.expected_delivery_date, source_file, load_timestamp, processing_date
FROM (SELECT * EXCLUDE (line_items), unnest(line_items) AS line FROM orders_bronze)
