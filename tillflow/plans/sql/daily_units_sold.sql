SELECT store_id, product_id, transaction_date AS stock_date, sum(quantity)::BIGINT AS sold
FROM sales_silver GROUP BY ALL
