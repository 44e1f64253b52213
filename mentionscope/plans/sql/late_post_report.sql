SELECT post_id, created_at AT TIME ZONE 'UTC' AS created_at, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT ON (post_id) post_id, created_at, fetched_at FROM social_posts)
WHERE epoch_us(fetched_at) - epoch_us(created_at) > 86400000000
