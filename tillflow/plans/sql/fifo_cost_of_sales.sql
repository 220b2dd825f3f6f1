WITH lots AS (
    SELECT store_id, product_id, unit_cost, quantity_shipped,
           sum(quantity_shipped) OVER (PARTITION BY store_id, product_id ORDER BY processing_date, unit_cost
                                       ROWS UNBOUNDED PRECEDING) AS lot_end
    FROM sound_deliveries
), days AS (
    SELECT *, sum(sold) OVER (PARTITION BY store_id, product_id ORDER BY stock_date) AS day_end FROM daily_units_sold
)
SELECT store_id, product_id, stock_date AS transaction_date, sold, round(coalesce(sum(taken), 0), 6) AS covered,
       round(coalesce(sum(taken * unit_cost), 0), 6) AS cost_of_sales
FROM (SELECT *, if(lot_end IS NOT NULL,
                   greatest(least(lot_end, day_end) - greatest(lot_end - quantity_shipped, day_end - sold), 0),
                   NULL) AS taken
      FROM days LEFT JOIN lots USING (store_id, product_id))
GROUP BY 1, 2, 3, 4
