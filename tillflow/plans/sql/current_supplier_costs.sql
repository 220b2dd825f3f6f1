SELECT product_id, supplier_id, supplier_price
FROM supplier_cost_updates WHERE product_id IS NOT NULL AND updated_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_on DESC, ingested_at DESC) = 1
    AND lower(is_active) IS DISTINCT FROM 'false'
