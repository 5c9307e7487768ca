-- The five cities with the highest offence rate per 1,000 residents in each state, 2015.
WITH rows AS (
  SELECT city, state_code AS state, offence_code,
    CASE WHEN regexp_full_match(trim(master_year), '[0-9]+') THEN TRY_CAST(trim(master_year) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(trim(population), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(population) AS DOUBLE) END AS pop
  FROM incident_reports
),
per_city AS (
  SELECT state, city, count(offence_code) AS n, max(pop) FILTER (WHERE pop > 0) AS population
  FROM rows WHERE yr = 2015 GROUP BY state, city
),
rated AS (
  SELECT state, city, n, population, n / population * 1000 AS rate FROM per_city
  WHERE city IS NOT NULL AND population IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY rate DESC, city) AS INTEGER) AS rank FROM rated
)
SELECT state, rank, city, n, population, rate FROM ranked WHERE rank <= 5
