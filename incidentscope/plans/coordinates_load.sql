-- One coordinate per place: the smallest (lat, lon) of the place's rows.
WITH split_places AS (
  SELECT string_split(address, ',')[1] AS city, trim(string_split(address, ',')[2]) AS state, lat, lon
  FROM place_coordinates
),
places AS (
  SELECT city, state, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state ORDER BY lat, lon) AS rn
    FROM split_places WHERE state IS NOT NULL)
  WHERE rn = 1
)
SELECT city, state, lat, lon FROM places
