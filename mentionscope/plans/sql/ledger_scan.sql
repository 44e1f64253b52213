SELECT packages, date_trunc('second', (posted_at AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND) AS posted_at,
       author, text, post_url, credit, draft, approved, sheet_label
FROM post_ledger
