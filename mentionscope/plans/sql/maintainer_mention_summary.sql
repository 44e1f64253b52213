WITH
-- include: _named_posts
owners AS (
  SELECT DISTINCT trim(package_name) AS package, maintainer FROM package_registry
  WHERE trim(package_name) <> '' AND maintainer IS NOT NULL
)
SELECT o.maintainer, count(DISTINCT r.post_id) AS n_posts, count(DISTINCT r.package) AS n_packages
FROM mention_rows r JOIN owners o USING (package) GROUP BY o.maintainer
