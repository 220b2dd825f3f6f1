SELECT *, units / sum(units) OVER (PARTITION BY product_id) AS unit_share,
       first(unit_price) OVER (PARTITION BY product_id ORDER BY units DESC, unit_price DESC) AS main_price,
       unit_price / main_price AS price_ratio
FROM (SELECT product_id, unit_price, sum(quantity)::BIGINT AS units, sum(total_amount)::BIGINT AS revenue,
             count(DISTINCT (store_id, transaction_date)) AS store_days,
             min(transaction_date) AS first_day, max(transaction_date) AS last_day
      FROM sales_silver GROUP BY ALL)
