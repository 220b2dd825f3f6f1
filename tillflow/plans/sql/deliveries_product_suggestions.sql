-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one byte each.
WITH unknown AS (
    SELECT supplier_id, product_id, product_name, count(*) AS row_count
    FROM deliveries_quarantine WHERE invalidation_type = 'PRODUCT_NOT_FOUND' GROUP BY ALL
), compared AS (
    SELECT DISTINCT u.supplier_id, u.product_name, p.product_id AS suggested_product_id,
           translate(trim(u.product_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sought,
           translate(trim(p.product_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS listed
    FROM unknown u JOIN current_supplier_costs c USING (supplier_id)
    JOIN current_products p ON p.product_id = c.product_id
    WHERE abs(length(sought) - length(listed)) <= 3
), closest AS (
    SELECT supplier_id, product_name, suggested_product_id, distance
    FROM (SELECT *, regexp_replace(sought || listed, '[[:ascii:]]', '', 'g') AS wide,
                 levenshtein(translate(sought, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                             translate(listed, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INTEGER AS distance
          FROM compared)
    WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY supplier_id, product_name ORDER BY distance, suggested_product_id) = 1
)
SELECT supplier_id, product_id, product_name, row_count, suggested_product_id, distance
FROM unknown LEFT JOIN closest USING (supplier_id, product_name)
