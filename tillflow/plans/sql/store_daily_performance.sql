WITH days AS (
    SELECT transaction_date, store_id, count(DISTINCT transaction_id) AS transactions,
           count(DISTINCT product_id) AS products,
           sum(quantity)::BIGINT AS units, sum(total_amount)::BIGINT AS revenue
    FROM sales_silver GROUP BY ALL
)
SELECT *, revenue / transactions AS mean_basket,
       (SELECT sum(revenue)::BIGINT FROM days o
        WHERE o.store_id = d.store_id AND d.transaction_date - o.transaction_date BETWEEN 0 AND 6) AS revenue_7d,
       (SELECT revenue FROM days o
        WHERE o.store_id = d.store_id AND o.transaction_date = d.transaction_date - 7) AS revenue_week_before,
       (SELECT 1 + count(*) FROM days o
        WHERE o.transaction_date = d.transaction_date AND o.revenue > d.revenue)::INTEGER AS chain_rank
FROM days d
