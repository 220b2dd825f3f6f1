SELECT transaction_date, store_id, l.product_id, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::BIGINT AS revenue,
       coalesce(sum(quantity) FILTER (supplier_price IS NULL), 0)::BIGINT AS uncosted_quantity,
       sum(quantity * supplier_price) AS cost, round(sum(total_amount - quantity * supplier_price), 6) AS profit
FROM (SELECT *, TRY_CAST(transaction_date_time AS TIMESTAMP) AS sold_at FROM sales_silver) l
LEFT JOIN supplier_cost_history_job v
       ON v.product_id = l.product_id AND start_at <= sold_at AND sold_at < coalesce(end_at, 'infinity')
GROUP BY ALL
