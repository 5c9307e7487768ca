-- Incident places resolved to their best US gazetteer candidate.
WITH named AS (
  SELECT DISTINCT city, state_code AS state, city || ', ' || state_code AS address
  FROM incident_reports WHERE city IS NOT NULL
),
ranked AS (
  SELECT address, candidate_rank, lat, lon,
    row_number() OVER (PARTITION BY address ORDER BY candidate_rank, lat, lon) AS rn
  FROM gazetteer WHERE country = 'us' AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT n.address, n.city, n.state, r.lat, r.lon, r.candidate_rank
FROM named n JOIN ranked r ON n.address = r.address AND r.rn = 1
