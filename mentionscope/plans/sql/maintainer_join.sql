WITH
-- include: _named_posts
exploded AS (
  SELECT post_id, CAST(generate_subscripts(packages, 1) AS INTEGER) AS pos, unnest(packages) AS package FROM named
)
SELECT e.post_id, e.pos, e.package, r.maintainer
FROM exploded e LEFT JOIN package_registry r ON trim(r.package_name) = e.package
