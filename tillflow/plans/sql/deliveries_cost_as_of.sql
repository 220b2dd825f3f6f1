SELECT receipt_id, shipment_day, store_id, d.supplier_id, d.product_id, quantity_shipped, unit_cost,
       v.supplier_id AS agreed_supplier_id, supplier_price AS agreed_price,
       CASE WHEN v.supplier_id IS NULL OR supplier_price IS NULL THEN 'NO_TERMS'
            WHEN d.supplier_id IS DISTINCT FROM v.supplier_id THEN 'OTHER_SUPPLIER'
            WHEN abs(unit_cost - supplier_price) > 0.01::DOUBLE THEN 'PRICE_MISMATCH' ELSE 'OK' END AS status,
       if(status = 'PRICE_MISMATCH', (unit_cost - supplier_price) * quantity_shipped, 0) AS overcharge
FROM sound_deliveries d
LEFT JOIN supplier_cost_history_job v
       ON v.product_id = d.product_id AND start_at <= shipment_day AND shipment_day < coalesce(end_at, 'infinity')
WHERE shipment_day IS NOT NULL
