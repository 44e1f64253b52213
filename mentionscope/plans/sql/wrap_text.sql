WITH flat AS (
  SELECT post_id, trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g')) AS t
  FROM (SELECT DISTINCT ON (post_id) post_id, text FROM social_posts)
)
SELECT post_id, regexp_replace(regexp_replace(t, '(.{1,40}|[^ ]+)(?: |$)', '\1' || chr(10), 'g'), '\n$', '') AS wrapped
FROM flat
