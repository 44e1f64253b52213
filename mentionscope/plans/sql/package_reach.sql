WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT package, count(*) AS n_posts, count(DISTINCT screen_name) AS n_authors,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM mention_rows GROUP BY package
