SELECT * EXCLUDE (basket, line),
       json_extract_string(line, '$.ProductID') AS product_id,
       CASE WHEN json_type(line, '$.Quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(line, '$.Quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(line, '$.UnitPrice') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(line, '$.UnitPrice') AS INTEGER) END AS unit_price,
       quantity::BIGINT * unit_price AS total_amount
FROM (SELECT *, unnest(basket) AS line FROM sales_baskets)
