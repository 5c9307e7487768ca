WITH best AS (
  SELECT address, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY candidate_rank, lat, lon) AS k
    FROM gazetteer WHERE country = 'us' AND lat IS NOT NULL AND lon IS NOT NULL) WHERE k = 1
), missed AS (
  SELECT city, state_code AS state, count(*) AS incidents FROM incident_reports
  WHERE city IS NOT NULL AND city || ', ' || state_code NOT IN (SELECT address FROM best)
  GROUP BY city, state_code
), near AS (
  SELECT m.*, b.address AS match, b.lat, b.lon,
         levenshtein(upper(trim(city, ' ')), upper(trim(left(address, length(address) - length(state) - 2), ' '))) AS distance
  FROM missed m JOIN best b ON right(b.address, length(m.state) + 2) = ', ' || m.state
)
SELECT city, state, match, CAST(distance AS INTEGER) AS distance, lat, lon, incidents
FROM near n WHERE distance <= 2 AND distance = (SELECT min(distance) FROM near x WHERE x.city = n.city AND x.state = n.state)
