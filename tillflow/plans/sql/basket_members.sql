SELECT DISTINCT dense_rank() OVER (ORDER BY transaction_date, store_id, transaction_id) AS basket, product_id
FROM sales_silver
