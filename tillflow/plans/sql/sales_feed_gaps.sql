WITH active AS (
    SELECT DISTINCT store_id, transaction_date AS day FROM sales_bronze
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT store_id, day + 1 AS first_day, coalesce(resumed - 1, final_day) AS last_day,
       (last_day - day)::INTEGER AS day_count, resumed IS NULL AS still_open
FROM (SELECT *, (SELECT max(day) FROM active) AS final_day,
             (SELECT min(day) FROM active later WHERE later.store_id = a.store_id AND later.day > a.day) AS resumed
      FROM active a)
WHERE day_count > 0
