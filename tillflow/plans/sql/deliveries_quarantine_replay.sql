SELECT receipt_id, shipment_date, store_id, d.supplier_id, d.product_id, quantity_shipped, unit_cost,
       supplier_price AS price_at_load,
       if(p.product_id IS NULL, 'PRODUCT_NOT_FOUND', 'SUPPLIER_PRICE_MISMATCH') AS rejected_as, source_file,
       d.load_timestamp
FROM deliveries_silver d
LEFT JOIN products_at_load p ON p.product_id = d.product_id AND p.load_timestamp = d.load_timestamp
LEFT JOIN costs_at_load c ON c.product_id = d.product_id AND c.load_timestamp = d.load_timestamp
    AND c.supplier_id = d.supplier_id
WHERE p.product_id IS NULL OR abs(unit_cost - supplier_price) > 0.01::DOUBLE
