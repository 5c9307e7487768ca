-- Place-years with two or more usable populations.
WITH rows AS (
  SELECT city, state_code AS state,
    CASE WHEN regexp_full_match(trim(master_year), '[0-9]+') THEN TRY_CAST(trim(master_year) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(trim(population), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(population) AS DOUBLE) END AS pop
  FROM incident_reports
)
SELECT city, state, yr, list_sort(list(DISTINCT pop) FILTER (WHERE pop IS NOT NULL AND pop <> 0)) AS populations,
  count(*) AS rows
FROM rows WHERE city IS NOT NULL AND yr IS NOT NULL
GROUP BY city, state, yr
HAVING count(DISTINCT pop) FILTER (WHERE pop IS NOT NULL AND pop <> 0) >= 2
