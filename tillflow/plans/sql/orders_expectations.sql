SELECT rule_name,
       count(*) FILTER (NOT in_silver) AS rows_checked,
       count(*) FILTER (NOT in_silver AND passed IS NOT TRUE) AS rows_failed,
       count(*) FILTER (in_silver) AS silver_checked,
       count(*) FILTER (in_silver AND passed IS NOT TRUE) AS silver_failed
FROM (SELECT in_silver, unnest([
          {rule_name: 'valid_order_id', passed: order_id IS NOT NULL},
          {rule_name: 'valid_store', passed: store_id IS NOT NULL},
          {rule_name: 'valid_product', passed: product_id IS NOT NULL},
          {rule_name: 'valid_supplier', passed: supplier_id IS NOT NULL},
          {rule_name: 'valid_expected_delivery', passed: expected_delivery_date IS NOT NULL},
          {rule_name: 'valid_generated_datetime', passed: generated_date_time IS NOT NULL},
          {rule_name: 'valid_quantity', passed: recommended_quantity > 0},
          {rule_name: 'valid_unit_cost', passed: unit_cost > 0},
          {rule_name: 'valid_forecast_confidence', passed: forecast_confidence BETWEEN 0 AND 1}
      ], recursive := true)
      FROM (SELECT *, false AS in_silver FROM orders_line_items
            UNION ALL BY NAME SELECT *, true AS in_silver FROM orders_silver
            -- Counted on neither side; it gives each rule a row even without input.
            UNION ALL BY NAME SELECT NULL AS in_silver))
GROUP BY ALL
