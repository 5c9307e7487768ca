-- 2015 city offence counts spread over the 8-pixel screen cells at zoom 4 whose centre is less than 23 pixels away.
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
pixels AS (
  SELECT row_number() OVER () AS point, n, (lon + 180) / 360 * 4096 AS x,
    (1 - ln(tan(radians(greatest(-85.0511, least(85.0511, lat)))) + 1 / cos(radians(greatest(-85.0511, least(85.0511, lat))))) / pi()) / 2 * 4096 AS y
  FROM points WHERE n > 0
),
offsets AS (SELECT unnest(range(-4, 5)) AS o),
around AS (
  SELECT point, n, CAST(floor(x / 8) AS BIGINT) + a.o AS cell_x, CAST(floor(y / 8) AS BIGINT) + b.o AS cell_y, x, y
  FROM pixels, offsets a, offsets b
),
shares AS (
  SELECT *, 1 - (((cell_x + 0.5) * 8 - x) ** 2 + ((cell_y + 0.5) * 8 - y) ** 2) / 529 AS share FROM around
),
spread AS (
  SELECT cell_x, cell_y, n * share / sum(share) OVER (PARTITION BY point) AS part FROM shares WHERE share > 0
)
SELECT cell_x, cell_y, sum(part) AS intensity FROM spread GROUP BY cell_x, cell_y
