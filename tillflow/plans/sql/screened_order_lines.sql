-- Order lines with their lookups and the first basic check that they fail.
SELECT l.*, supplier_price, threshold_quantity,
       CASE WHEN order_id IS NULL OR store_id IS NULL OR recommended_quantity IS NULL
                 OR coalesce(l.product_id, '-') = '-' OR coalesce(supplier_id, '-') = '-' THEN 'MISSING_COLUMNS'
            WHEN recommended_quantity <= 0 THEN 'INVALID_QUANTITY'
            WHEN order_date IS NULL OR expected_delivery_date IS NULL THEN 'UNDATED'
            WHEN expected_delivery_date < order_date THEN 'PAST_DELIVERY_DATE'
            WHEN l.product_id NOT IN (SELECT product_id FROM current_products)
                           THEN 'PRODUCT_NOT_FOUND' END AS stopped_at
FROM orders_line_items l
LEFT JOIN current_supplier_costs USING (product_id, supplier_id)
LEFT JOIN greatest_thresholds USING (product_id, store_id)
