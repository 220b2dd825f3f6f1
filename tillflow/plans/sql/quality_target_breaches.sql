SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS day_count,
       min(success_rate) AS worst_rate,
       sum(invalid_records)::BIGINT AS invalid_records, sum(total_records)::BIGINT AS total_records
FROM (SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INTEGER AS run
      FROM (SELECT *, if(regexp_full_match(date_category, '\d{4}-\d\d-\d\d'), TRY_CAST(date_category AS DATE),
                         NULL) AS day
            FROM (SELECT 'sales' AS feed, * FROM sales_health_metrics
                  UNION ALL SELECT 'deliveries', * FROM deliveries_health_metrics
                  UNION ALL SELECT 'orders', * FROM orders_health_metrics))
      WHERE day IS NOT NULL AND success_rate <= 95)
GROUP BY feed, run
