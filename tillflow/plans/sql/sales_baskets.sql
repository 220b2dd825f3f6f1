-- Bronze sales with the basket as a list of JSON values, null where it cannot be parsed.
SELECT * EXCLUDE (document, elements),
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
                      THEN elements END AS basket
FROM (SELECT *, CASE WHEN json_valid(product_details_json) THEN product_details_json ELSE 'null' END AS document,
             CASE json_type(document) WHEN 'OBJECT' THEN [json_extract(document, '$')]
                                      WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
      FROM sales_bronze)
