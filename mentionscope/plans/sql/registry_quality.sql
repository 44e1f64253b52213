SELECT * FROM (
  SELECT package_name, count(*) AS n_rows, trim(package_name) = '' AS is_blank,
         trim(package_name) <> package_name AS is_padded, count(DISTINCT maintainer) AS n_maintainers
  FROM package_registry GROUP BY package_name)
WHERE n_rows > 1 OR is_blank OR is_padded OR n_maintainers = 0
