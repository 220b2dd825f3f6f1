SELECT category AS date_category,
       count(*) FILTER (is_valid) AS valid_records, count(*) FILTER (NOT is_valid) AS invalid_records,
       count(*) AS total_records, floor(10000 * valid_records / total_records + 0.5) / 100 AS success_rate
FROM (SELECT strftime(order_date, '%Y-%m-%d') AS category, true AS is_valid FROM orders_silver
      UNION ALL
      SELECT date_category, false FROM orders_quarantine)
GROUP BY 1
