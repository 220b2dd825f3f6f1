-- Costs are rounded as they are written, so they go through text.
SELECT order_id, generated_date_time, store_id, order_date, expected_delivery_date, product_id,
       coalesce(p.product_name, l.product_name) AS product_name, p.category_id, department_id, description,
       p.unit_of_measure, supplier_id, store_inventory, forecasted_demand, forecast_confidence, recommended_quantity,
       coalesce(round(TRY_CAST(l.unit_cost::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, l.unit_cost) AS unit_cost,
       coalesce(round(TRY_CAST(l.total_cost::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, l.total_cost) AS total_cost,
       priority, historical_metrics, supplier_price, threshold_quantity, source_file, load_timestamp, processing_date
FROM orders_line_items l
JOIN current_products p USING (product_id)
JOIN current_supplier_costs USING (product_id, supplier_id)
LEFT JOIN greatest_thresholds USING (product_id, store_id)
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND product_id <> '-' AND supplier_id <> '-'
  AND recommended_quantity > 0 AND l.unit_cost > 0 AND expected_delivery_date >= order_date
  AND abs(l.unit_cost - supplier_price) <= 0.01::DOUBLE
  AND (threshold_quantity IS NULL OR recommended_quantity <= 3 * threshold_quantity::BIGINT)
