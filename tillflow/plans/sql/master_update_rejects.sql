SELECT * FROM (
    SELECT 'product_updates' AS dataset, product_id, NULL::VARCHAR AS store_id, ingested_at,
           start_date::TIMESTAMP AS effective_at, outcome, source_file, sheet_name
    FROM product_update_outcomes
    UNION ALL
    SELECT 'product_price_updates', product_id, store_id, ingested_at, updated_on, outcome, source_file, sheet_name
    FROM price_update_outcomes
    UNION ALL
    SELECT 'supplier_cost_updates', product_id, NULL, ingested_at, updated_on, outcome, source_file, sheet_name
    FROM cost_update_outcomes
)
WHERE outcome IS NOT NULL
