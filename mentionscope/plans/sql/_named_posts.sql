-- include: _tracked_names
one_post AS (SELECT DISTINCT ON (post_id) * FROM social_posts),
hits AS (
  SELECT post_id, unnest(m) AS doubled, generate_subscripts(m, 1) AS k FROM (
    SELECT post_id, regexp_extract_all(regexp_replace(coalesce(text, ''), '([^\p{L}\p{Nd}_])', '\1\1', 'g'),
                                       (SELECT p FROM pat), 1) AS m
    FROM one_post)
),
named AS (
  SELECT post_id, list(name ORDER BY first_k) AS packages FROM (
    SELECT post_id, n.name, min(k) AS first_k FROM hits JOIN names n USING (doubled) GROUP BY ALL)
  GROUP BY post_id
),
mention_posts AS (
  SELECT p.post_id, p.created_at AT TIME ZONE 'UTC' AS created_at, p.screen_name, n.packages
  FROM one_post p JOIN named n USING (post_id)
  WHERE NOT p.is_retweet
    AND (p.screen_name IS NULL OR lower(p.screen_name) NOT IN ('pkgwatchfeed', 'releases_mirror', 'org_announce'))
),
mention_rows AS (
  SELECT post_id, created_at, screen_name, unnest(packages) AS package FROM mention_posts
),
