WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT package, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS n_posts,
       count(DISTINCT screen_name) AS n_authors
FROM mention_rows GROUP BY ALL
