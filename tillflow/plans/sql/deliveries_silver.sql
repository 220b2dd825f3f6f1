SELECT receipt_id, shipment_date, store_id, supplier_id, product_id, p.product_name, category_id, department_id,
       description, p.unit_of_measure, quantity_shipped, unit_cost, total_cost, expiry_date, source_file,
       load_timestamp,
       processing_date
FROM sound_deliveries
JOIN current_products p USING (product_id)
JOIN current_supplier_costs USING (product_id, supplier_id)
WHERE abs(unit_cost - supplier_price) <= 0.01::DOUBLE
