SELECT if(category = '', 'UNKNOWN', category) AS date_category,
       count(*) FILTER (is_valid) AS valid_records, count(*) FILTER (NOT is_valid) AS invalid_records,
       count(*) AS total_records, floor(10000 * valid_records / total_records + 0.5) / 100 AS success_rate
FROM (SELECT shipment_date AS category, true AS is_valid FROM deliveries_silver
      UNION ALL
      SELECT date_category, false FROM deliveries_quarantine)
GROUP BY 1
