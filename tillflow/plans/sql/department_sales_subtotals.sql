SELECT date_trunc('month', transaction_date)::DATE AS month_start, total_level,
       if(depth >= 1, department_id, NULL) AS department_id, if(depth >= 2, category_id, NULL) AS category_id,
       if(depth >= 3, product_id, NULL) AS product_id, sum(quantity)::BIGINT AS units,
       sum(total_amount)::BIGINT AS revenue,
       count(DISTINCT (transaction_date, store_id, transaction_id)) AS baskets
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth, unnest(['chain', 'department', 'category', 'product']) AS total_level
      FROM sales_silver)
GROUP BY 1, 2, 3, 4, 5
