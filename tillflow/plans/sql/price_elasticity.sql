SELECT department_id, count(DISTINCT product_id) AS products, count(*) AS observations,
       if(sum(dx * dx) >= 1e-12, sum(dx * dy) / sum(dx * dx), NULL) AS elasticity,
       if(sum(dx * dx) >= 1e-12 AND sum(dy * dy) >= 1e-12, corr(dx, dy) ^ 2, NULL) AS r_squared
FROM (SELECT *, x - avg(x) OVER (PARTITION BY product_id) AS dx, y - avg(y) OVER (PARTITION BY product_id) AS dy
      FROM (SELECT department_id, product_id, date_trunc('week', transaction_date) AS week,
                   ln(sum(quantity)) AS y, ln(sum(total_amount) / sum(quantity)) AS x
            FROM sales_silver GROUP BY ALL))
GROUP BY ALL
