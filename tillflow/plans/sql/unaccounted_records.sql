SELECT 'sales' AS feed, 'EMPTY_LIST' AS cause, transaction_id AS record_id, store_id, NULL::VARCHAR AS product_id,
       source_file
FROM sales_baskets
WHERE len(basket) = 0 AND transaction_id || transaction_date_time || store_id || payment_method IS NOT NULL
UNION ALL
SELECT 'sales', 'BAD_DATE', transaction_id, store_id, product_id, source_file
FROM sales_line_items SEMI JOIN current_products USING (product_id)
WHERE transaction_date IS NULL AND product_id <> '' AND quantity > 0 AND unit_price > 0
  AND transaction_id || transaction_date_time || store_id || payment_method IS NOT NULL
UNION ALL
SELECT 'deliveries', 'NO_SUPPLIER_PRICE', receipt_id, store_id, product_id, source_file
FROM sound_deliveries SEMI JOIN current_products USING (product_id)
LEFT JOIN current_supplier_costs USING (product_id, supplier_id)
WHERE supplier_price IS NULL
UNION ALL
SELECT 'orders', 'EMPTY_LIST', order_id, NULL, NULL, source_file FROM orders_bronze WHERE len(line_items) = 0
UNION ALL
SELECT 'orders', if(stopped_at = 'UNDATED', 'BAD_DATE', 'BAD_COST'), order_id, store_id, product_id, source_file
FROM screened_order_lines
WHERE stopped_at = 'UNDATED'
   OR (stopped_at IS NULL AND supplier_price IS NOT NULL
       AND (unit_cost IS NULL
            OR (unit_cost = 0 AND abs(supplier_price) <= 0.01::DOUBLE
                AND coalesce(recommended_quantity <= 3 * threshold_quantity::BIGINT, true))))
