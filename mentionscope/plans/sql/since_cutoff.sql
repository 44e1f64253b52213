SELECT post_id, created_at AT TIME ZONE 'UTC' AS created_at FROM social_posts
WHERE created_at AT TIME ZONE 'UTC' >= TIMESTAMP '2024-06-23 18:00:00'
