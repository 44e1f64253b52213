SELECT count(*) AS n, count(DISTINCT post_id) AS distinct_posts, count(*) >= 18000 AS saturated
FROM social_posts
