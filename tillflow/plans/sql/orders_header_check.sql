SELECT order_id, order_date, source_file, order_summary.total_line_items AS stated_count,
       coalesce(len(line_items), 0)::INTEGER AS line_count, order_summary.total_order_value AS stated_value,
       round(coalesce(list_sum(list_transform(line_items, lambda line: line.total_cost)), 0), 6) AS line_value,
       coalesce(stated_count <> line_count, false) AS count_differs,
       coalesce(round(abs(stated_value - line_value), 6) > 0.01::DOUBLE, false) AS value_differs
FROM supplier_orders
WHERE count_differs OR value_differs
