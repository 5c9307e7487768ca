-- Per agency: rows, distinct reports, zero-incident rows, rows arriving over 90 days late.
-- Timestamps are returned as UTC wall-clock values.
WITH dated AS (
  SELECT *, CASE WHEN length(incident_date) = 8 AND regexp_full_match(incident_date, '[0-9]{8}')
                 THEN CAST(try_strptime(incident_date, '%Y%m%d') AS DATE) END AS d
  FROM incident_reports
),
per_agency AS (
  SELECT agency_id, count(*) AS rows, count(DISTINCT report_id) AS reports,
    count(*) FILTER (WHERE offence_code IS NULL) AS zero_incident_rows,
    count(*) FILTER (WHERE d IS NOT NULL AND epoch(submitted_at) > ((d - DATE '1970-01-01') + 90) * 86400) AS late_rows,
    min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
  FROM dated GROUP BY agency_id
)
SELECT p.agency_id, a.agency_name, a.agency_type, a.state_code AS state, p.rows, p.reports,
  p.zero_incident_rows, p.late_rows,
  p.first_submitted AT TIME ZONE 'UTC' AS first_submitted, p.last_submitted AT TIME ZONE 'UTC' AS last_submitted
FROM per_agency p LEFT JOIN agencies a ON p.agency_id = a.agency_id
