SELECT site, CAST(m AS DATE) AS month, base_url || '/' || strftime(m, '%Y/%m') AS archive_url
FROM blog_sites, range(DATE '2024-05-01', DATE '2024-06-30', INTERVAL 1 MONTH) AS r(m)
WHERE active
