SELECT s.source_type, coalesce(l.latest, s.start_date) AS cutoff
FROM newsletter_sources s
LEFT JOIN (SELECT source_type, max(issue_date) AS latest FROM digest_ledger WHERE issue_date IS NOT NULL GROUP BY 1) l
  USING (source_type)
