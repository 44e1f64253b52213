WITH
-- include: _named_posts
counts AS (SELECT package, count(*) AS est_posts FROM mention_rows GROUP BY package)
SELECT CAST(row_number() OVER (ORDER BY est_posts DESC, package) AS INTEGER) AS rank, package, est_posts
FROM counts ORDER BY est_posts DESC, package LIMIT 20
