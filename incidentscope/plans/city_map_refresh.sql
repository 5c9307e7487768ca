-- City rates of 2015 and yearly city counts, over known places and those that the latest geocoder replies resolve.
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
known AS (
  SELECT city, state, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state ORDER BY lat, lon) AS rn
    FROM split_places WHERE state IS NOT NULL)
  WHERE rn = 1
),
missing AS (
  SELECT DISTINCT city, state, city || ', ' || state AS address FROM rows
  WHERE city IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.city = rows.city AND k.state = rows.state)
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC) AS rn
                 FROM geocode_replies) WHERE rn = 1
),
parsed AS (SELECT address, requested_at,
    CASE WHEN jb IS NULL THEN 'ERROR'
         WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0 THEN 'OK'
         WHEN json_type(jb) = 'ARRAY' THEN 'NOT_FOUND'
         ELSE 'ERROR' END AS status,
    CASE WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0
         THEN TRY_CAST(json_extract_string(jb, '$[0].lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0
         THEN TRY_CAST(json_extract_string(jb, '$[0].lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(jb) = 'OBJECT'
         THEN json_extract_string(jb, '$.error') END AS error FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM latest)),
places AS (
  SELECT city, state, lat, lon, false AS new_place FROM known
  UNION ALL
  SELECT city, state, lat, lon, true FROM missing JOIN parsed USING (address)
  WHERE status = 'OK' AND lat IS NOT NULL AND lon IS NOT NULL
),
rates AS (
  SELECT DISTINCT city, state, offence, rate FROM (
    SELECT city, state, offence, pop, count(offence_code) / pop * 1000 AS rate FROM rows
    WHERE yr = 2015 AND pop > 0 GROUP BY city, state, offence, pop)
),
reports AS (
  SELECT 'rates' AS report, city, state, offence, rate AS measure, 2015 AS yr FROM rates
  UNION ALL
  SELECT 'counts', city, state, offence, CAST(count(offence_code) AS DOUBLE), yr FROM rows
  GROUP BY city, state, offence, yr
)
SELECT report, city, state, offence, measure, lat, lon, yr, new_place,
  rank() OVER (PARTITION BY report ORDER BY measure DESC) AS position
FROM reports JOIN places USING (city, state)
