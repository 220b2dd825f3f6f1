SELECT l.transaction_date, l.store_id, sum(lines)::BIGINT AS line_count, sum(amount)::BIGINT AS revenue,
       sum(lines - lines // copies)::BIGINT AS repeated_lines,
       sum(amount - amount // copies)::BIGINT AS repeated_revenue, repeated_revenue / revenue AS repeated_share
FROM (SELECT transaction_id, transaction_date_time, transaction_date, store_id, product_details_json, payment_method,
             count(*) AS lines, sum(total_amount) AS amount
      FROM sales_basket_lines SEMI JOIN current_products USING (product_id)
      WHERE transaction_date IS NOT NULL AND quantity > 0 AND unit_price > 0
      GROUP BY ALL) l
JOIN sales_dedup_stream d USING (transaction_id, transaction_date_time, store_id, product_details_json)
WHERE l.payment_method IS NOT DISTINCT FROM d.payment_method
GROUP BY 1, 2
