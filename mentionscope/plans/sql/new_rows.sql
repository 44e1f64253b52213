WITH
-- include: _named_posts
candidates AS (
  SELECT n.post_id, array_to_string(n.packages, chr(10)) AS packages,
         date_trunc('second', (p.created_at AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND) AS posted_at
  FROM named n JOIN one_post p USING (post_id)
)
SELECT c.* FROM candidates c
WHERE NOT EXISTS (
  SELECT 1 FROM post_ledger l
  WHERE l.packages IS NOT DISTINCT FROM c.packages AND (l.posted_at AT TIME ZONE 'UTC') IS NOT DISTINCT FROM c.posted_at)
