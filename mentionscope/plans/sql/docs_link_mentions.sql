WITH
-- include: _named_posts
linked AS (
  SELECT DISTINCT post_id, created_at, screen_name AS author, regexp_extract(link, '^https://docs\.example\.org/([^/?#]+)', 1) AS package
  FROM (SELECT *, unnest(urls_expanded_url) AS link FROM social_posts)
  WHERE NOT is_retweet
    AND (screen_name IS NULL OR lower(screen_name) NOT IN ('pkgwatchfeed', 'releases_mirror', 'org_announce'))
)
SELECT l.post_id, l.package, l.created_at, l.author, coalesce(list_contains(n.packages, l.package), false) AS in_text
FROM linked l LEFT JOIN named n USING (post_id)
WHERE l.package <> '' AND l.package IN (SELECT trim(package_name) FROM package_registry)
