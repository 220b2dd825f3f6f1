SELECT processing_date, transaction_date, store_id, product_id, unit_price,
       if(row_number() OVER so_far = 1, 'insert', 'update') AS change_type, added_quantity, added_amount,
       (sum(added_quantity) OVER so_far)::BIGINT AS total_quantity,
       (sum(added_amount) OVER so_far)::BIGINT AS total_amount
FROM (SELECT processing_date, transaction_date, store_id, product_id, unit_price,
             sum(quantity)::BIGINT AS added_quantity, sum(total_amount)::BIGINT AS added_amount
      FROM sales_silver GROUP BY ALL)
WINDOW so_far AS (PARTITION BY transaction_date, store_id, product_id, unit_price ORDER BY processing_date)
