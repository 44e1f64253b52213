WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT post_id, packages FROM named
