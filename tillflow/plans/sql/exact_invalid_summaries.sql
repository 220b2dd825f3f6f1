-- The monitor tables only estimate affected_files; here it is exact.
SELECT feed, date_category, invalidation_type, reason, count(*) AS invalid_count, min(load_timestamp) AS first_seen,
       max(load_timestamp) AS last_seen, count(DISTINCT source_file) AS affected_files
FROM feed_rejections GROUP BY ALL
