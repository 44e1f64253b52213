WITH
-- include: _named_posts
missing AS (SELECT name AS package FROM first_maintainer WHERE maintainer IS NULL)
SELECT r.package, count(*) AS n_posts, max(r.created_at) AS last_seen
FROM mention_rows r JOIN missing USING (package) GROUP BY r.package
