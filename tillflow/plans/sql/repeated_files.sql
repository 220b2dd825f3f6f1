WITH records AS (
    SELECT 'sales' AS feed, source_file, arrived_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (source_file, arrived_at)))) AS record
    FROM daily_sales
    UNION ALL
    SELECT 'deliveries', source_file, arrived_at, to_json(struct_pack(*COLUMNS(* EXCLUDE (source_file, arrived_at))))
    FROM inbound_deliveries
    UNION ALL
    SELECT 'orders', source_file, arrived_at, to_json(struct_pack(*COLUMNS(* EXCLUDE (source_file, arrived_at))))
    FROM supplier_orders
), contents AS (
    SELECT feed, source_file, min(arrived_at) AS arrived_at, list_sort(list(DISTINCT record::VARCHAR)) AS content
    FROM records GROUP BY feed, source_file
)
SELECT feed, source_file,
       first_value(source_file) OVER (PARTITION BY feed, content ORDER BY arrived_at, source_file) AS repeats
FROM contents QUALIFY repeats <> source_file
