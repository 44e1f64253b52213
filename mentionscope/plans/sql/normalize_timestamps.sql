SELECT post_id,
       date_trunc('second', (created_at AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND) AS second,
       date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
FROM social_posts
