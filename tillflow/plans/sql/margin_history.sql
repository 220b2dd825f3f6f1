SELECT product_id, store_id, greatest(p.start_at, c.start_at) AS start_at, least(p.end_at, c.end_at) AS end_at,
       selling_price, supplier_id, supplier_price, selling_price - supplier_price AS unit_margin
FROM product_price_history_job p JOIN supplier_cost_history_job c USING (product_id)
WHERE p.start_at < coalesce(c.end_at, 'infinity') AND c.start_at < coalesce(p.end_at, 'infinity')
