SELECT product_id, product_name, category_id, department_id, description, unit_of_measure
FROM product_updates WHERE product_id IS NOT NULL AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC, ingested_at DESC) = 1
    AND lower(delete_flag) IS DISTINCT FROM 'true'
