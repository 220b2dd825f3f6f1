WITH RECURSIVE days AS MATERIALIZED (
    SELECT store_id, product_id, stock_date, coalesce(s.sold, 0) AS sold, shipped, worth,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY stock_date) AS step
    FROM daily_units_sold s
    FULL JOIN (SELECT store_id, product_id, processing_date AS stock_date, sum(quantity_shipped) AS shipped,
                      sum(quantity_shipped * unit_cost) AS worth
               FROM sound_deliveries GROUP BY ALL) USING (store_id, product_id, stock_date)
), closings AS (
    SELECT store_id, product_id, step, stock_date, sold, greatest(coalesce(shipped, 0) - sold, 0) AS stock,
           worth / shipped AS average_cost
    FROM days WHERE step = 1
    UNION ALL
    SELECT d.store_id, d.product_id, d.step, d.stock_date, d.sold, greatest(c.stock + coalesce(shipped, 0) - d.sold, 0),
           CASE WHEN shipped IS NULL THEN c.average_cost WHEN c.average_cost IS NULL THEN worth / shipped
                ELSE (c.stock * c.average_cost + worth) / (c.stock + shipped) END
    FROM closings c JOIN days d ON d.store_id = c.store_id AND d.product_id = c.product_id AND d.step = c.step + 1
)
SELECT store_id, product_id, stock_date, sold, round(stock, 6) AS stock, average_cost,
       sold * average_cost AS cost_of_sales
FROM closings
