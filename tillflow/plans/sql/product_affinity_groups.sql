WITH RECURSIVE supports AS (SELECT product_id, count(*) AS n FROM basket_members GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.product_id AS one, b.product_id AS other, count(*) AS shared
          FROM basket_members a JOIN basket_members b USING (basket) WHERE a.product_id <> b.product_id GROUP BY ALL)
    JOIN supports a ON a.product_id = one JOIN supports b ON b.product_id = other
    WHERE shared >= 3 AND 20 * shared >= greatest(a.n, b.n)
      AND shared * (SELECT count(DISTINCT basket) FROM basket_members) >= 2 * a.n * b.n
), reached AS (
    SELECT product_id, product_id AS origin FROM supports
    UNION
    SELECT other, origin FROM reached JOIN links ON one = product_id WHERE origin < other
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE one = product_id) AS link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY 1)
