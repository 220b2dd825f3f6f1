WITH lots AS (
    SELECT store_id, product_id, processing_date,
           if(regexp_full_match(expiry_date, '\d{4}-\d\d-\d\d'), TRY_CAST(expiry_date AS DATE), NULL) AS expires_on,
           sum(quantity_shipped) AS shipped, sum(quantity_shipped * unit_cost) AS worth
    FROM sound_deliveries GROUP BY ALL
), leftovers AS (
    SELECT *, round(least(shipped, sum(shipped) OVER queue - coalesce(sold, 0)), 6) AS unsold
    FROM lots
    LEFT JOIN (SELECT store_id, product_id, sum(quantity) AS sold FROM sales_silver GROUP BY ALL)
         USING (store_id, product_id)
    WINDOW queue AS (PARTITION BY store_id, product_id ORDER BY processing_date, expires_on NULLS LAST)
)
SELECT store_id, product_id, expires_on, (expires_on - today)::INTEGER AS days_left, sum(unsold) AS units,
       sum(unsold * worth / shipped) AS stock_value
FROM leftovers
JOIN (SELECT max(processing_date) AS today FROM sales_bronze) ON expires_on - today <= 14
WHERE unsold > 0
GROUP BY ALL
