SELECT receipt_id, shipment_date, store_id, supplier_id, product_id, product_name, quantity_shipped, unit_cost,
       total_cost,
       expiry_date, remarks, invalidation_type, reason,
       if(coalesce(shipment_date, '') IN ('', '-'),
          regexp_extract(source_file, '/inbound_deliveries/(\d{4}-\d\d-\d\d)/', 1), shipment_date) AS date_category,
       source_file, load_timestamp, processing_date
FROM (
    SELECT *, 'MISSING_COLUMNS' AS invalidation_type,
           concat_ws('; ', if(receipt_id IS NULL, 'ReceiptID null', NULL),
                     if(shipment_date IS NULL, 'ShipmentDate null', NULL),
                           if(store_id IS NULL, 'StoreID null', NULL), if(product_id IS NULL, 'ProductID null', NULL),
                           if(quantity_shipped IS NULL, 'QuantityShipped null', NULL),
                           if(unit_cost IS NULL, 'UnitCost null', NULL)) AS reason
    FROM deliveries_bronze
    UNION ALL BY NAME
    SELECT *, 'QUALITY_VIOLATION' AS invalidation_type,
           concat_ws('; ', if(quantity_shipped <= 0, 'QuantityShipped <=0', NULL),
                     if(unit_cost < 0, 'UnitCost <0', NULL)) AS reason
    FROM deliveries_bronze WHERE product_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'PRODUCT_NOT_FOUND' AS invalidation_type, 'Product not found' AS reason
    FROM sound_deliveries ANTI JOIN current_products USING (product_id)
    UNION ALL BY NAME
    SELECT *, 'SUPPLIER_PRICE_MISMATCH' AS invalidation_type,
           'Supplier price mismatch: Expected ' || supplier_price || ', Got ' || unit_cost AS reason
    FROM sound_deliveries JOIN current_supplier_costs USING (product_id, supplier_id)
    WHERE abs(unit_cost - supplier_price) > 0.01::DOUBLE
)
WHERE reason <> ''
