-- Per state, incident rows whose place has no coordinates, and their share.
WITH split_places AS (
  SELECT string_split(address, ',')[1] AS city, trim(string_split(address, ',')[2]) AS state, lat, lon
  FROM place_coordinates
),
places AS (
  SELECT city, state, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state ORDER BY lat, lon) AS rn
    FROM split_places WHERE state IS NOT NULL)
  WHERE rn = 1
),
flagged AS (
  SELECT i.state_code AS state,
    CASE WHEN EXISTS (SELECT 1 FROM places p WHERE p.city = i.city AND p.state = i.state_code)
         THEN 0 ELSE 1 END AS unlocated
  FROM incident_reports i
)
SELECT state, count(*) AS rows, CAST(sum(unlocated) AS BIGINT) AS unlocated,
  sum(unlocated) / count(*) AS share
FROM flagged GROUP BY state
