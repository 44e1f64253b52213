WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT n.post_id, CAST(generate_subscripts(n.packages, 1) AS INTEGER) AS pos, unnest(n.packages) AS package,
       p.created_at AT TIME ZONE 'UTC' AS created_at, p.screen_name
FROM named n JOIN one_post p USING (post_id)
