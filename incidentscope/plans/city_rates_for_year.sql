-- Offence rate per 1,000 residents per located city in reporting year 2015.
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
rates AS (
  SELECT city, state, offence, pop, count(offence_code) / pop * 1000 AS rate
  FROM rows WHERE yr = 2015
  GROUP BY city, state, offence, pop
  HAVING pop IS NOT NULL AND pop <> 0
)
SELECT DISTINCT r.city, r.state, r.offence, r.rate, p.lat, p.lon
FROM rates r JOIN places p ON r.city = p.city AND r.state = p.state
