WITH denied AS (
  SELECT package_name FROM (SELECT DISTINCT package_name FROM package_registry WHERE trim(package_name) <> '')
  ORDER BY package_name LIMIT 4
)
SELECT package_name, maintainer, description, added_on FROM package_registry
WHERE package_name NOT IN (SELECT package_name FROM denied)
