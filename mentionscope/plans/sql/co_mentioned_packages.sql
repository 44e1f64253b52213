WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT a.package AS package_a, b.package AS package_b, count(*) AS n_posts
FROM mention_rows a JOIN mention_rows b ON a.post_id = b.post_id AND a.package < b.package
GROUP BY ALL
