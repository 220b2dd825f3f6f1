SELECT *, round(sum(delivered - sold) OVER (PARTITION BY store_id, product_id ORDER BY stock_date), 6) AS balance
FROM (SELECT store_id, product_id, stock_date, coalesce(shipped, 0) AS delivered, coalesce(s.sold, 0) AS sold
      FROM daily_units_sold s
      FULL JOIN (SELECT store_id, product_id, processing_date AS stock_date, sum(quantity_shipped) AS shipped
                 FROM deliveries_silver GROUP BY ALL) USING (store_id, product_id, stock_date))
