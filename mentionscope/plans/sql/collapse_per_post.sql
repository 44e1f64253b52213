WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT date_trunc('second', (p.created_at AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND) AS posted_at,
       p.status_url, p.text, p.screen_name AS author, array_to_string(n.packages, chr(10)) AS packages
FROM named n JOIN one_post p USING (post_id)
