names AS (
  SELECT DISTINCT trim(package_name) AS name,
         regexp_replace(trim(package_name), '([^\p{L}\p{Nd}_])', '\1\1', 'g') AS doubled
  FROM package_registry WHERE trim(package_name) <> ''
),
pat AS (
  -- Every character that is not a letter, digit or underscore is doubled in names and
  -- texts, so the boundary consumed after one match is still there before the next.
  SELECT coalesce('(?:^|[^\p{L}\p{Nd}_])(' || string_agg(regexp_escape(doubled), '|' ORDER BY length(doubled) DESC, doubled)
         || ')(?:[^\p{L}\p{Nd}_]|$)', '[^\s\S]') AS p
  FROM names
),
first_maintainer AS (
  SELECT name, maintainer FROM (
    SELECT trim(package_name) AS name, maintainer, row_number() OVER (PARTITION BY trim(package_name) ORDER BY rowid) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid FROM package_registry)
    WHERE trim(package_name) <> '') WHERE rn = 1
),
