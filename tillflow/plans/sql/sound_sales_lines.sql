SELECT * FROM sales_line_items
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND unit_price > 0
