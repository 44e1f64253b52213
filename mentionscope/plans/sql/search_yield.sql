WITH
-- include: _named_posts
searched AS (
  SELECT p.post_id, CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day, n.post_id IS NOT NULL AS named
  FROM one_post p LEFT JOIN named n USING (post_id)
  WHERE NOT p.is_retweet
    AND regexp_matches(lower(p.text), '(?:^|[^\p{L}\p{Nd}_])(?:#fernstats|fernhollow|pkghub)(?:[^\p{L}\p{Nd}_]|$)')
)
SELECT day, count(*) AS n_search_posts, count(*) FILTER (WHERE named) AS n_with_package
FROM searched GROUP BY day
