SELECT transaction_date, store_id, min(load_timestamp) AS first_load_timestamp,
       max(load_timestamp) AS last_load_timestamp, count(DISTINCT processing_date) AS load_days,
       sum(total_amount)::BIGINT AS revenue, sum(if(is_late, total_amount, 0))::BIGINT AS late_revenue,
       late_revenue / revenue AS late_share
FROM (SELECT *, processing_date > min(processing_date) OVER (PARTITION BY transaction_date, store_id) AS is_late
      FROM sales_silver)
GROUP BY transaction_date, store_id
