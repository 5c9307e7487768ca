-- Offences per incident month as reported before 2016, and estimated once late reports are in, straight from the definition of growth.
WITH first_versions AS (
  SELECT offence_code, submitted_at AT TIME ZONE 'UTC' AS sent,
    CASE WHEN regexp_full_match(incident_date, '[0-9]{8}') THEN CAST(try_strptime(incident_date, '%Y%m%d') AS DATE) END AS day
  FROM incident_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY submitted_at) = 1
),
reports AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, date_diff('month', day, DATE '2015-12-01') AS age,
    greatest(date_diff('month', day, sent), 0) AS delay
  FROM first_versions WHERE sent < '2016-01-01' AND offence_code IS NOT NULL AND day < '2016-01-01'
),
cells AS (SELECT age, delay, count(*) AS c FROM reports GROUP BY age, delay),
growth AS (
  SELECT d, coalesce(sum(c) FILTER (delay <= d + 1) / nullif(sum(c) FILTER (delay <= d), 0), 1) AS g
  FROM (SELECT unnest(range((SELECT max(age) FROM cells))) AS d) JOIN cells ON age >= d + 1 GROUP BY d
),
months AS (SELECT month_start, age, count(*) AS reported FROM reports GROUP BY month_start, age)
SELECT month_start, reported, reported * coalesce(product(g), 1) AS estimate
FROM months LEFT JOIN growth ON d >= age GROUP BY month_start, reported
