SELECT store_id, product_id, min(stock_date) AS first_day, recovered_on, threshold_quantity,
       min(balance) AS lowest_balance,
       sum(sold)::BIGINT AS sold_in_spell
FROM (SELECT *, min(stock_date) FILTER (balance >= threshold_quantity)
                    OVER (PARTITION BY store_id, product_id ORDER BY stock_date DESC) AS recovered_on
      FROM stock_daily_balance JOIN greatest_thresholds USING (store_id, product_id))
WHERE balance < threshold_quantity
GROUP BY ALL
