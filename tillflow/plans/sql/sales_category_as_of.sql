SELECT transaction_date, v.product_id IS NOT NULL AS has_version, department_id, category_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, sum(total_amount)::BIGINT AS total_amount
FROM sound_sales_lines l
LEFT JOIN product_master_job v
       ON v.product_id = l.product_id AND start_at <= transaction_date
           AND transaction_date < coalesce(end_at, 'infinity')
GROUP BY ALL
