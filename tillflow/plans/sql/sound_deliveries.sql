SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d\d-\d\d')
               THEN TRY_CAST(shipment_date AS DATE) END AS shipment_day
FROM deliveries_bronze
WHERE receipt_id IS NOT NULL AND shipment_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity_shipped > 0 AND unit_cost >= 0
