SELECT rule_name,
       count(*) FILTER (NOT in_silver) AS rows_checked,
       count(*) FILTER (NOT in_silver AND passed IS NOT TRUE) AS rows_failed,
       count(*) FILTER (in_silver) AS silver_checked,
       count(*) FILTER (in_silver AND passed IS NOT TRUE) AS silver_failed
FROM (SELECT in_silver, unnest([
          {rule_name: 'valid_receipt_id', passed: receipt_id IS NOT NULL},
          {rule_name: 'valid_product', passed: product_id IS NOT NULL},
          {rule_name: 'valid_quantity', passed: quantity_shipped > 0},
          {rule_name: 'valid_cost', passed: unit_cost >= 0},
          {rule_name: 'valid_store', passed: store_id IS NOT NULL}
      ], recursive := true)
      FROM (SELECT *, false AS in_silver FROM deliveries_bronze
            UNION ALL BY NAME SELECT *, true AS in_silver FROM deliveries_silver
            -- Counted on neither side; it gives each rule a row even without input.
            UNION ALL BY NAME SELECT NULL AS in_silver))
GROUP BY ALL
