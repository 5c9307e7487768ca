-- Offences per 1,000 residents of each state and reporting year.
WITH rows AS (
  SELECT upper(trim(city)) AS city, state_code AS state, CAST(trim(master_year) AS INTEGER) AS yr, offence_code,
    CASE WHEN regexp_full_match(trim(population), '[0-9]+') AND CAST(trim(population) AS DOUBLE) > 0
         THEN CAST(trim(population) AS DOUBLE) END AS people
  FROM incident_reports WHERE regexp_full_match(trim(master_year), '[0-9]+')
),
residents AS (
  SELECT city, state, yr, max(people) AS population FROM rows
  WHERE city IS NOT NULL AND people IS NOT NULL GROUP BY city, state, yr
),
people AS (SELECT state, yr, sum(population) AS population FROM residents GROUP BY state, yr),
offences AS (
  SELECT r.state, r.yr, count(CASE WHEN p.city IS NOT NULL THEN r.offence_code END) AS n,
    count(CASE WHEN p.city IS NULL THEN r.offence_code END) AS left_out
  FROM rows r LEFT JOIN residents p ON r.city = p.city AND r.state = p.state AND r.yr = p.yr
  GROUP BY r.state, r.yr
)
SELECT state, yr, n, population, n / population * 1000 AS rate, left_out
FROM people JOIN offences USING (state, yr)
