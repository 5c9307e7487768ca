-- Runs of months without a report, per agency, from its first month to the latest month of any agency.
WITH dated AS (
  SELECT agency_id, submitted_at AT TIME ZONE 'UTC' AS submitted_at,
    CASE WHEN regexp_full_match(incident_date, '[0-9]{8}')
         THEN CAST(try_strptime(incident_date, '%Y%m%d') AS DATE) END AS day
  FROM incident_reports
),
reported AS (SELECT DISTINCT agency_id, date_trunc('month', day) AS month FROM dated WHERE day <= submitted_at),
periods AS (SELECT agency_id, min(month) AS first, (SELECT max(month) FROM reported) AS last FROM reported GROUP BY agency_id),
expected AS (
  SELECT agency_id, last, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM periods
),
missing AS (
  SELECT e.*, month - to_months(CAST(row_number() OVER (PARTITION BY e.agency_id ORDER BY month) AS INTEGER)) AS run
  FROM expected e ANTI JOIN reported r ON e.agency_id = r.agency_id AND e.month = r.month
),
gaps AS (
  SELECT agency_id, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
    max(month) = any_value(last) AS ongoing
  FROM missing GROUP BY agency_id, run
  UNION ALL
  SELECT agency_id, NULL, NULL, NULL, true FROM agencies WHERE agency_id NOT IN (SELECT agency_id FROM reported)
)
SELECT g.agency_id, a.agency_name, a.state_code AS state, first_month, last_month, months, ongoing
FROM gaps g LEFT JOIN agencies a ON g.agency_id = a.agency_id
