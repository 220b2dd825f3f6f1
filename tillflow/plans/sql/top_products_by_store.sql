SELECT week_start, store_id, (row_number() OVER (store_week ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank,
       product_id, product_name, units, revenue, revenue / sum(revenue) OVER store_week AS revenue_share
FROM (SELECT date_trunc('week', transaction_date)::DATE AS week_start, store_id, product_id, product_name,
             sum(quantity)::BIGINT AS units, sum(total_amount)::BIGINT AS revenue
      FROM sales_silver GROUP BY ALL)
WINDOW store_week AS (PARTITION BY week_start, store_id)
QUALIFY sales_rank <= 10
