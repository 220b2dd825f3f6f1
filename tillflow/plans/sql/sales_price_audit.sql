SELECT transaction_date, l.store_id, count(*) AS line_count, count(*) FILTER (selling_price IS NULL) AS unlisted_lines,
       count(*) FILTER (unit_price < selling_price) AS under_lines,
       count(*) FILTER (unit_price > selling_price) AS over_lines,
       coalesce(sum(quantity * abs(unit_price - selling_price)) FILTER (unit_price < selling_price), 0) AS undercharged,
       coalesce(sum(quantity * abs(unit_price - selling_price)) FILTER (unit_price > selling_price), 0) AS overcharged
FROM (SELECT *, TRY_CAST(transaction_date_time AS TIMESTAMP) AS sold_at FROM sales_silver) l
LEFT JOIN product_price_history_job v
       ON v.product_id = l.product_id AND v.store_id = l.store_id AND start_at <= sold_at
           AND sold_at < coalesce(end_at, 'infinity')
GROUP BY ALL
