-- Yearly offences of each city against the number its population leads one to expect.
WITH rows AS (
  SELECT upper(trim(city)) AS city, state_code AS state, CAST(trim(master_year) AS INTEGER) AS yr, offence_code,
    CASE WHEN regexp_full_match(trim(population), '[0-9]+') THEN CAST(trim(population) AS DOUBLE) END AS people
  FROM incident_reports WHERE regexp_full_match(trim(master_year), '[0-9]+') AND city IS NOT NULL
),
places AS (
  SELECT city, state, yr, count(offence_code) AS n, max(people) AS population FROM rows
  GROUP BY city, state, yr HAVING max(people) > 0
),
expected AS (
  SELECT *, population * (sum(n) OVER (PARTITION BY yr) / sum(population) OVER (PARTITION BY yr)) AS expected FROM places
)
SELECT city, state, yr, n, population, expected, 2 * (sqrt(n) - sqrt(expected)) AS score FROM expected
