SELECT CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE lower(trim(approved)) = 'y') AS n_accepted,
       count(*) FILTER (WHERE lower(trim(approved)) = 'n') AS n_rejected,
       count(*) FILTER (WHERE approved IS NULL OR lower(trim(approved)) NOT IN ('y', 'n')) AS n_open
FROM post_ledger GROUP BY 1
