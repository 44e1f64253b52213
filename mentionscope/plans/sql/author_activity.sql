WITH
-- include: _named_posts
per_author AS (
  SELECT screen_name, count(DISTINCT post_id) AS n_posts, count(DISTINCT package) AS n_packages
  FROM mention_rows WHERE screen_name IS NOT NULL GROUP BY screen_name
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, screen_name) AS INTEGER) AS rank, screen_name, n_posts, n_packages
FROM per_author ORDER BY n_posts DESC, screen_name LIMIT 100
