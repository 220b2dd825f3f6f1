SELECT supplier_id, address, count(*) AS mentions,
       regexp_full_match(address, '[[:alnum:]._%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}') AS is_valid
FROM (SELECT supplier_id, unnest(regexp_split_to_array(remarks, '[ \t\n\r]')) AS address FROM inbound_deliveries)
WHERE contains(address, '@')
GROUP BY supplier_id, address
