SELECT order_id, order_date, store_id, product_id, supplier_id, recommended_quantity, unit_cost, expected_delivery_date,
       invalidation_type, reason,
       coalesce(strftime(order_date, '%Y-%m-%d'),
                regexp_extract(source_file, '/supplier_orders/(\d{4}-\d\d-\d\d)/', 1)) AS date_category,
       source_file, load_timestamp, processing_date
FROM (
    SELECT * EXCLUDE (line_items), 'MISSING_ITEMS' AS invalidation_type FROM orders_bronze WHERE line_items IS NULL
    UNION ALL BY NAME
    SELECT *, stopped_at AS invalidation_type FROM screened_order_lines
    UNION ALL BY NAME
    SELECT *, unnest([if(supplier_price IS NULL, 'SUPPLIER_NOT_FOUND', NULL),
                      if(abs(unit_cost - supplier_price) > 0.01::DOUBLE, 'PRICE_MISMATCH', NULL),
                      if(unit_cost < 0, 'NEGATIVE_UNIT_PRICE', NULL),
                      if(abs(unit_cost - supplier_price) <= 0.01::DOUBLE AND unit_cost >= 0
                         AND recommended_quantity > 3 * threshold_quantity::BIGINT, 'EXCEEDS_THRESHOLD',
                         NULL)]) AS invalidation_type
    FROM screened_order_lines WHERE stopped_at IS NULL
)
JOIN (VALUES ('MISSING_ITEMS', 'LineItems array null/empty'),
             ('MISSING_COLUMNS', 'Missing required fields'),
             ('INVALID_QUANTITY', 'RecommendedQuantity <= 0'),
             ('PAST_DELIVERY_DATE', 'ExpectedDeliveryDate in past'),
             ('PRODUCT_NOT_FOUND', 'ProductID not in master'),
             ('SUPPLIER_NOT_FOUND', 'SupplierID/ProductID combination not found'),
             ('PRICE_MISMATCH', 'UnitCost deviates >0.01 from supplier price'),
             ('NEGATIVE_UNIT_PRICE', 'UnitCost negative'),
             ('EXCEEDS_THRESHOLD', 'RecommendedQuantity exceeds 3x safety threshold')
     ) reasons (invalidation_type, reason) USING (invalidation_type)
