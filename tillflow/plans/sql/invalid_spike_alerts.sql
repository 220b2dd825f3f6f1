WITH counts AS (
    SELECT feed, invalidation_type, TRY_CAST(date_category AS DATE) AS alert_date, count(*) AS invalid_count
    FROM feed_rejections WHERE regexp_full_match(date_category, '\d{4}-\d\d-\d\d') GROUP BY ALL
)
SELECT * FROM (
    SELECT *, (SELECT coalesce(sum(invalid_count), 0)::BIGINT FROM counts earlier
               WHERE earlier.feed = c.feed AND earlier.invalidation_type = c.invalidation_type
                 AND c.alert_date - earlier.alert_date BETWEEN 1 AND 7) AS prior_count
    FROM counts c
    WHERE alert_date >= (SELECT min(alert_date) + 7 FROM counts same_feed WHERE same_feed.feed = c.feed)
)
WHERE invalid_count >= 5 AND 7 * invalid_count > 3 * prior_count
