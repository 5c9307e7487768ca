-- 2015 offence rate of each located city beside that of its ten nearest cities of similar size, by comparing all pairs.
WITH years AS (
  SELECT upper(trim(city)) AS city, state_code AS state, count(offence_code) AS n,
    max(CASE WHEN regexp_full_match(trim(population), '[0-9]+') THEN CAST(trim(population) AS DOUBLE) END) AS population
  FROM incident_reports
  WHERE regexp_full_match(trim(master_year), '[0-9]+') AND CAST(trim(master_year) AS INTEGER) = 2015 AND city IS NOT NULL
  GROUP BY 1, 2
),
places AS (
  SELECT string_split(address, ',')[1] AS city, trim(string_split(address, ',')[2]) AS state, min(struct_pack(lat, lon)) AS p
  FROM place_coordinates GROUP BY 1, 2
),
cities AS (
  SELECT city, state, n, population, radians(p.lat) AS lat, radians(p.lon) AS lon
  FROM years JOIN places USING (city, state) WHERE population > 0
),
pairs AS (
  SELECT a.city, a.state, b.n, b.population, b.city AS peer_city, b.state AS peer_state,
    2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM cities a JOIN cities b ON b.population BETWEEN a.population / 2 AND a.population * 2 AND (a.city, a.state) <> (b.city, b.state)
),
peers AS (
  SELECT city, state, count(*) AS peers, sum(n) / sum(population) * 1000 AS peer_rate, max(km) AS reach_km
  FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY km, peer_state, peer_city) <= 10)
  GROUP BY city, state
)
SELECT city, state, c.n / c.population * 1000 AS rate, coalesce(peers, 0) AS peers, peer_rate, reach_km
FROM cities c LEFT JOIN peers USING (city, state)
