-- The four city reports of one job, tagged: rates and counts for 2015 and for all years.
SELECT 'rates_year' AS report, city, state, offence, CAST(rate AS DOUBLE) AS measure, lat, lon, CAST(NULL AS INTEGER) AS yr FROM (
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
)
UNION ALL
SELECT 'rates_all' AS report, city, state, offence, CAST(rate AS DOUBLE) AS measure, lat, lon, yr AS yr FROM (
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
  SELECT city, state, offence, yr, pop, count(offence_code) / pop * 1000 AS rate
  FROM rows
  GROUP BY city, state, offence, yr, pop
  HAVING pop IS NOT NULL AND pop <> 0
),
place_years AS (SELECT DISTINCT city, state, yr FROM rows)
SELECT DISTINCT r.city, r.state, r.offence, r.rate, p.lat, p.lon, y.yr
FROM rates r
JOIN place_years y ON r.city = y.city AND r.state = y.state
JOIN places p ON r.city = p.city AND r.state = p.state
)
UNION ALL
SELECT 'counts_year' AS report, city, state, offence, CAST(n AS DOUBLE) AS measure, lat, lon, CAST(NULL AS INTEGER) AS yr FROM (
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
  SELECT city, state, offence, count(offence_code) AS n FROM rows WHERE yr = 2015
  GROUP BY city, state, offence
)
SELECT c.city, c.state, c.offence, c.n, p.lat, p.lon
FROM counted c JOIN places p ON c.city = p.city AND c.state = p.state
)
UNION ALL
SELECT 'counts_all' AS report, city, state, offence, CAST(n AS DOUBLE) AS measure, lat, lon, yr AS yr FROM (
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
)
