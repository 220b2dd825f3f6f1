SELECT transaction_id, transaction_date_time, transaction_date, store_id, payment_method, product_details_json,
       product_id, quantity, unit_price, invalidation_type, reason,
       coalesce(strftime(transaction_date, '%Y-%m-%d'),
                regexp_extract(source_file, '/daily_sales/(\d{4}-\d\d-\d\d)/', 1)) AS date_category,
       source_file, load_timestamp, processing_date
FROM (
    SELECT *, 'JSON_PARSE_ERROR' AS invalidation_type, 'JSON parse failed' AS reason
    FROM sales_baskets WHERE basket IS NULL
    UNION ALL BY NAME
    SELECT *, 'MISSING_COLUMNS' AS invalidation_type,
           concat_ws('; ', if(transaction_id IS NULL, 'TransactionID null', NULL),
                           if(transaction_date_time IS NULL, 'DateTime null', NULL),
                           if(store_id IS NULL, 'StoreID is null', NULL),
                           if(payment_method IS NULL, 'PaymentMethod is null', NULL)) AS reason
    FROM sales_bronze
    UNION ALL BY NAME
    SELECT *, 'PRODUCT_NOT_FOUND' AS invalidation_type, 'Product not found' AS reason
    FROM sales_basket_lines ANTI JOIN current_products USING (product_id)
    UNION ALL BY NAME
    SELECT *, 'QUALITY_VIOLATION' AS invalidation_type,
           concat_ws('; ', if(coalesce(product_id, '') = '', 'ProductID null', NULL),
                           if(quantity IS NULL, 'Quantity null', NULL), if(quantity <= 0, 'Quantity <=0', NULL),
                           if(unit_price IS NULL, 'UnitPrice null', NULL),
                           if(unit_price <= 0, 'UnitPrice <=0', NULL)) AS reason
    FROM sales_basket_lines
)
WHERE reason <> ''
