SELECT CAST(row_number() OVER (ORDER BY created_at DESC, post_id) AS INTEGER) AS rank, post_id,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM (SELECT DISTINCT ON (post_id) post_id, created_at FROM social_posts)
ORDER BY created_at DESC, post_id
LIMIT 18000
