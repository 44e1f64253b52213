WITH valid AS (
  SELECT try_strptime(sheet_label, '%Y-%m-%d %H:%M:%S') AS t FROM post_ledger
  WHERE regexp_full_match(sheet_label, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT packages, posted_at AT TIME ZONE 'UTC' AS posted_at, author, text, post_url, credit, draft, approved, sheet_label
FROM post_ledger
WHERE sheet_label = (SELECT strftime(max(t), '%Y-%m-%d %H:%M:%S') FROM valid WHERE t IS NOT NULL)
