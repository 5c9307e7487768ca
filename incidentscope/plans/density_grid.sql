-- 2015 city offence counts summed into 8-pixel screen cells at zoom 4.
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
  SELECT city, state, offence, count(offence_code) AS n FROM rows WHERE yr = 2015 GROUP BY city, state, offence
),
points AS (
  SELECT c.n, p.lat, p.lon FROM counted c JOIN places p ON c.city = p.city AND c.state = p.state
),
celled AS (SELECT n, CAST(floor((lon + 180) / 360 * (256 * 16 / 8.0)) AS BIGINT) AS cell_x, CAST(floor((1 - ln(tan(radians(greatest(-85.0511, least(85.0511, lat)))) + 1 / cos(radians(greatest(-85.0511, least(85.0511, lat))))) / pi()) / 2 * (256 * 16 / 8.0)) AS BIGINT) AS cell_y FROM points)
SELECT cell_x, cell_y, CAST(sum(n) AS BIGINT) AS weight, count(*) AS points FROM celled GROUP BY cell_x, cell_y
