-- The supplier terms that were current at each moment when a delivery of that product was loaded.
SELECT loads.product_id, load_timestamp, supplier_id, supplier_price
FROM (SELECT DISTINCT product_id, load_timestamp FROM deliveries_bronze) loads
JOIN supplier_cost_updates u ON u.product_id = loads.product_id AND ingested_at <= load_timestamp
    AND updated_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loads.product_id, load_timestamp ORDER BY updated_on DESC, ingested_at DESC) = 1
    AND lower(is_active) IS DISTINCT FROM 'false'
