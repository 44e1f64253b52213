WITH
-- include: _named_posts
credits AS (
  SELECT post_id, list(maintainer ORDER BY first_pos) AS names FROM (
    SELECT post_id, m.maintainer, min(x.pos) AS first_pos FROM (
      SELECT post_id, generate_subscripts(packages, 1) AS pos, unnest(packages) AS package FROM named) x
    JOIN first_maintainer m ON m.name = x.package
    WHERE m.maintainer IS NOT NULL GROUP BY ALL)
  GROUP BY post_id
)
SELECT n.post_id, CASE WHEN len(c.names) > 0 THEN array_to_string(c.names, ' and ') END AS credit,
       CAST(coalesce(len(c.names), 0) AS INTEGER) AS n_maintainers
FROM named n LEFT JOIN credits c USING (post_id)
