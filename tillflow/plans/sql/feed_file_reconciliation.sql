SELECT feed, source_file, count(*) FILTER (layer = 'bronze') AS raw_rows,
       count(*) FILTER (layer = 'lines') AS line_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'quarantine') AS quarantine_rows,
       min(load_timestamp) AS load_timestamp
FROM (SELECT 'sales' AS feed, 'bronze' AS layer, source_file, load_timestamp FROM sales_bronze
      UNION ALL SELECT 'sales', 'lines', source_file, NULL FROM sales_line_items
      UNION ALL SELECT 'sales', 'silver', source_file, NULL FROM sales_silver
      UNION ALL SELECT 'deliveries', unnest(['bronze', 'lines']), source_file, load_timestamp FROM deliveries_bronze
      UNION ALL SELECT 'deliveries', 'silver', source_file, NULL FROM deliveries_silver
      UNION ALL SELECT 'orders', 'bronze', source_file, load_timestamp FROM orders_bronze
      UNION ALL SELECT 'orders', 'lines', source_file, NULL FROM orders_line_items
      UNION ALL SELECT 'orders', 'silver', source_file, NULL FROM orders_silver
      UNION ALL SELECT feed, 'quarantine', source_file, NULL FROM feed_rejections)
GROUP BY ALL
