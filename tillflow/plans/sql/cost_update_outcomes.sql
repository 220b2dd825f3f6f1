-- Every staged row with what became of it; a null outcome means that it opens or ends a version.
SELECT *, CASE WHEN product_id IS NULL THEN 'NULL_KEY'
               WHEN updated_on IS NULL THEN 'NULL_SEQUENCE'
               WHEN superseded THEN 'SUPERSEDED'
               WHEN is_delete AND lag(is_delete, 1, true) OVER earlier THEN 'NOTHING_TO_DELETE'
               WHEN NOT is_delete AND NOT lag(is_delete, 1, true) OVER earlier
                    AND state IS NOT DISTINCT FROM lag(state) OVER earlier THEN 'UNCHANGED' END AS outcome
FROM (SELECT *, coalesce(lower(is_active) = 'false', false) AS is_delete,
             row(supplier_id, supplier_price) AS state,
             ingested_at < max(ingested_at) OVER (PARTITION BY product_id, updated_on) AS superseded
      FROM supplier_cost_updates)
WINDOW earlier AS (PARTITION BY product_id, superseded, updated_on IS NULL ORDER BY updated_on)
