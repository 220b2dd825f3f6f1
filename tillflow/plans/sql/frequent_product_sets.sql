WITH totals AS (SELECT count(DISTINCT basket) AS n FROM basket_members),
singles AS (SELECT product_id, count(*) / (SELECT n FROM totals) AS share FROM basket_members GROUP BY 1),
seen_1 AS (SELECT basket, [product_id] AS products, share FROM basket_members JOIN singles USING (product_id)),
seen_2 AS (
    SELECT basket, list_append(a.products, b.products[1]) AS products, a.share * b.share AS share
    FROM seen_1 a JOIN seen_1 b USING (basket) WHERE b.products[1] > a.products[-1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= greatest(10, (SELECT n FROM totals) / 5000)
), seen_3 AS (
    SELECT basket, list_append(a.products, b.products[1]) AS products, a.share * b.share AS share
    FROM seen_2 a JOIN seen_1 b USING (basket) WHERE b.products[1] > a.products[-1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= greatest(10, (SELECT n FROM totals) / 5000)
), seen_4 AS (
    SELECT basket, list_append(a.products, b.products[1]) AS products, a.share * b.share AS share
    FROM seen_3 a JOIN seen_1 b USING (basket) WHERE b.products[1] > a.products[-1]
    QUALIFY count(*) OVER (PARTITION BY a.products, b.products) >= greatest(10, (SELECT n FROM totals) / 5000)
)
SELECT products, len(products)::INTEGER AS set_size, baskets, support, support / share AS lift
FROM (SELECT products, count(*) AS baskets, count(*) / (SELECT n FROM totals) AS support, min(share) AS share
      FROM (SELECT * FROM seen_2 UNION ALL SELECT * FROM seen_3 UNION ALL SELECT * FROM seen_4)
      GROUP BY products)
