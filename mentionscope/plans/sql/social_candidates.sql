WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT m.post_id, date_trunc('second', m.created_at + INTERVAL 500 MILLISECOND) AS posted_at,
       m.screen_name AS author, array_to_string(m.packages, chr(10)) AS packages
FROM mention_posts m JOIN one_post p USING (post_id)
WHERE m.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND m.created_at < TIMESTAMP '2024-07-01 00:00:00'
  AND regexp_matches(lower(p.text), '(?:^|[^\p{L}\p{Nd}_])(?:#fernstats|fernhollow|pkghub)(?:[^\p{L}\p{Nd}_]|$)')
