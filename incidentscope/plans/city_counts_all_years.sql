-- All-years city offence totals, each listed under every reporting year the city has rows in.
WITH rows AS (
  SELECT i.city, i.state_code AS state, trim(o.offence_label) AS offence, i.offence_code,
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(trim(i.population), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(i.population) AS DOUBLE) END AS pop
  FROM incident_reports i
  LEFT JOIN offence_codes o ON i.offence_code = o.offence_code
),
split_places AS (
  SELECT string_split(address, ',')[1] AS city, trim(string_split(address, ',')[2]) AS state, lat, lon
  FROM place_coordinates
),
places AS (
  SELECT city, state, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state ORDER BY lat, lon) AS rn
    FROM split_places WHERE state IS NOT NULL)
  WHERE rn = 1
),
counted AS (
  SELECT city, state, offence, count(offence_code) AS n FROM rows
  GROUP BY city, state, offence
),
place_years AS (SELECT DISTINCT city, state, yr FROM rows)
SELECT c.city, c.state, c.offence, c.n, p.lat, p.lon, y.yr
FROM counted c
JOIN place_years y ON c.city = y.city AND c.state = y.state
JOIN places p ON c.city = p.city AND c.state = p.state
