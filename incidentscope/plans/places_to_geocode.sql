-- Places named in the incidents that have no coordinates yet.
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
named AS (
  SELECT city, state_code AS state, count(*) AS rows FROM incident_reports
  WHERE city IS NOT NULL GROUP BY city, state_code
)
SELECT n.city, n.state, n.city || ', ' || n.state AS address, n.rows
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.city = n.city AND p.state = n.state)
