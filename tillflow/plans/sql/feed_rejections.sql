SELECT 'sales' AS feed, date_category, invalidation_type, reason, source_file, load_timestamp FROM sales_quarantine
UNION ALL
SELECT 'deliveries', date_category, invalidation_type, reason, source_file, load_timestamp FROM deliveries_quarantine
UNION ALL
SELECT 'orders', date_category, invalidation_type, reason, source_file, load_timestamp FROM orders_quarantine
