-- The fields of each data line of the files that have the right header.
SELECT feed, path AS source_file, timezone('Europe/London', timezone('UTC', arrived_at)) AS load_timestamp,
       load_timestamp::DATE AS processing_date,
       list_transform(
           if(feed = 'daily_sales', regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                                    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)),
           lambda raw: nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')) AS field
FROM (SELECT feed, path, arrived_at, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
      FROM feed_files JOIN landing_header_check USING (path) WHERE status = 'OK')
WHERE line <> ''
