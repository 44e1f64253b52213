WITH items AS (
  SELECT 'social' AS source, (posted_at AT TIME ZONE 'UTC')::DATE AS item_date, packages AS subject, post_url AS url, draft, approved FROM post_ledger
  UNION ALL SELECT 'digest', issue_date, package, issue_url, draft, approved FROM digest_ledger
  UNION ALL SELECT 'blog', post_date, title, link, draft, approved FROM blog_ledger
)
SELECT source, item_date, trim(regexp_replace(subject, '\s+', ' ', 'g')) AS subject, url, arg_max(draft, (trim(draft) <> '', draft)) AS draft
FROM items WHERE lower(trim(approved)) = 'y'
GROUP BY ALL
