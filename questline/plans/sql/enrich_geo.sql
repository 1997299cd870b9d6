-- Each raw (country, state, region) with cleaned names and row count.
WITH raw AS (
  SELECT country_code AS raw_country_code, state AS raw_state, region AS raw_region, COUNT(*) AS rows
  FROM inapp_events GROUP BY ALL
),
states AS (SELECT DISTINCT country_code, code, name FROM places WHERE kind = 'state'),
countries AS (SELECT DISTINCT code, name FROM places WHERE kind = 'country'),
continents AS (SELECT DISTINCT code, name FROM places WHERE kind = 'continent')
SELECT raw_country_code, raw_state, raw_region,
  CASE WHEN raw_state IS NULL THEN NULL
       WHEN length(raw_state) > 3 THEN
         replace(replace(replace(replace(replace(replace(replace(raw_state,
           'Djong', 'Dong'), 'Djinh', 'Dinh'), ' Province', ''), ' City', ''), 'Hanoi', 'Ha Noi'), 'Haiphong', 'Hai Phong'), 'Djak', 'Dak')
       ELSE COALESCE((SELECT name FROM states s WHERE s.country_code = raw.raw_country_code AND s.code = raw.raw_state), 'unknown')
  END AS state,
  CASE WHEN raw_country_code IS NULL THEN NULL
       WHEN raw_country_code = 'Vietnam' THEN 'Viet Nam'
       WHEN length(raw_country_code) > 2 THEN raw_country_code
       ELSE COALESCE((SELECT name FROM countries c WHERE c.code = raw.raw_country_code), 'unknown')
  END AS country,
  CASE WHEN raw_region IS NULL THEN NULL
       WHEN length(raw_region) > 2 THEN raw_region
       ELSE COALESCE((SELECT name FROM continents c WHERE c.code = raw.raw_region), 'unknown')
  END AS region,
  rows
FROM raw
