SELECT model_version, date_trunc('week', order_date)::DATE AS week_start, count(*) AS line_count,
       sum(forecast)::BIGINT AS forecast_units, sum(actual)::BIGINT AS actual_units,
       avg(abs(forecast - actual)) AS mean_absolute_error,
       sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS weighted_error
FROM (SELECT model_version, order_date, forecast,
             (SELECT coalesce(sum(sold), 0) FROM daily_units_sold s
              WHERE s.store_id = f.store_id AND s.product_id = f.product_id AND s.stock_date - f.order_date BETWEEN 0
                  AND 6) AS actual
      FROM (SELECT model_version, order_date, line.store_id, line.product_id, line.forecasted_demand AS forecast
            FROM (SELECT model_metadata.model_version, order_date, unnest(line_items) AS line FROM supplier_orders)) f
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND forecast IS NOT NULL
        AND order_date >= (SELECT min(stock_date) FROM daily_units_sold)
        AND order_date + 6 <= (SELECT max(stock_date) FROM daily_units_sold))
GROUP BY ALL
