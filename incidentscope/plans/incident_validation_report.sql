-- Per submission file, the rows failing each basic check.
WITH checked AS (
  SELECT i.source_file,
    NOT coalesce(length(trim(i.master_year)) = 4 AND regexp_full_match(trim(i.master_year), '[0-9]+'), false) AS bad_year,
    (CASE WHEN length(i.incident_date) = 8 AND regexp_full_match(i.incident_date, '[0-9]{8}') THEN CAST(try_strptime(i.incident_date, '%Y%m%d') AS DATE) END) IS NULL AS bad_date,
    NOT coalesce(regexp_full_match(trim(i.population), '[0-9]+') AND TRY_CAST(trim(i.population) AS DOUBLE) <> 0, false) AS bad_population,
    i.offence_code IS NULL AS no_offence,
    (i.offence_code IS NOT NULL AND o.offence_code IS NULL)
      OR (i.location_code IS NOT NULL AND l.location_code IS NULL)
      OR (i.bias_code IS NOT NULL AND b.bias_code IS NULL)
      OR (i.offender_race_code IS NOT NULL AND g.offender_code IS NULL) AS unknown_code
  FROM incident_reports i
  LEFT JOIN offence_codes o ON i.offence_code = o.offence_code
  LEFT JOIN location_codes l ON i.location_code = l.location_code
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
  LEFT JOIN offender_codes g ON i.offender_race_code = g.offender_code
),
per_file AS (
  SELECT source_file, count(*) AS rows,
    count(*) FILTER (WHERE bad_year) AS bad_year,
    count(*) FILTER (WHERE bad_date) AS bad_date,
    count(*) FILTER (WHERE bad_population) AS bad_population,
    count(*) FILTER (WHERE no_offence) AS no_offence,
    count(*) FILTER (WHERE unknown_code) AS unknown_code
  FROM checked GROUP BY source_file
),
distinct_per_file AS (
  SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM incident_reports) GROUP BY source_file
)
SELECT p.source_file, p.rows, p.bad_year, p.bad_date, p.bad_population, p.no_offence, p.unknown_code,
  p.rows - d.d AS repeated
FROM per_file p JOIN distinct_per_file d ON p.source_file = d.source_file
