-- Coordinates for incident places without any, from their latest stored reply.
WITH split_places AS (
  SELECT string_split(address, ',')[1] AS city, trim(string_split(address, ',')[2]) AS state
  FROM place_coordinates
),
places AS (SELECT DISTINCT city, state FROM split_places WHERE state IS NOT NULL),
missing AS (
  SELECT DISTINCT i.city || ', ' || i.state_code AS address FROM incident_reports i
  WHERE i.city IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM places p WHERE p.city = i.city AND p.state = i.state_code)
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
         THEN json_extract_string(jb, '$.error') END AS error FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM latest))
SELECT m.address, p.lat, p.lon, p.status
FROM missing m JOIN parsed p ON m.address = p.address
WHERE p.status = 'OK'
