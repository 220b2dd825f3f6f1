SELECT origin, path, arrived_at, octet_length(bytes) AS size_bytes, sha256(bytes) AS sha256,
       list_filter(string_split(path, '/')[:-2], lambda f: regexp_full_match(f, '\d{4}-\d\d-\d\d'))[1] AS folder_date,
       nullif(first(path) OVER (PARTITION BY origin, bytes ORDER BY arrived_at, path), path) AS copy_of
FROM (SELECT 'feed_files' AS origin, path, arrived_at, encode(content) AS bytes FROM feed_files
      UNION ALL
      SELECT 'master_workbooks', path, arrived_at, content FROM master_workbooks)
WHERE NOT contains(path, 'checkpoint')
