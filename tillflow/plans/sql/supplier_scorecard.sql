SELECT supplier_id, date_trunc('month', processing_date)::DATE AS month_start, count(expired) AS delivered_rows,
       count(accepted) AS accepted_rows, coalesce(sum(accepted), 0) AS accepted_value,
       accepted_rows / delivered_rows AS acceptance_rate, count(excess) AS mismatch_rows,
       coalesce(sum(excess) FILTER (excess > 0), 0) AS overcharged,
       coalesce(sum(-excess) FILTER (excess < 0), 0) AS undercharged,
       count(*) FILTER (expired) AS expired_rows
FROM (SELECT supplier_id, processing_date,
             coalesce(regexp_full_match(shipment_date || ' ' || expiry_date, '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
                      AND TRY_CAST(expiry_date AS DATE) < TRY_CAST(shipment_date AS DATE), false) AS expired
      FROM deliveries_bronze
      UNION ALL BY NAME
      SELECT supplier_id, processing_date, quantity_shipped * unit_cost AS accepted FROM deliveries_silver
      UNION ALL BY NAME
      SELECT supplier_id, processing_date, quantity_shipped * (unit_cost - supplier_price) AS excess
      FROM deliveries_quarantine JOIN current_supplier_costs USING (product_id, supplier_id)
      WHERE invalidation_type = 'SUPPLIER_PRICE_MISMATCH')
GROUP BY 1, 2
