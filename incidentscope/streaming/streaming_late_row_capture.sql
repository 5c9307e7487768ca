-- Rows that arrived more than 90 days after a real incident date, with the lag in days.
-- Timestamps are returned as UTC wall-clock values.
WITH dated AS (
  SELECT *, CASE WHEN length(incident_date) = 8 AND regexp_full_match(incident_date, '[0-9]{8}')
                 THEN CAST(try_strptime(incident_date, '%Y%m%d') AS DATE) END AS d
  FROM incident_reports
)
SELECT report_id, incident_date, submitted_at AT TIME ZONE 'UTC' AS submitted_at, source_file,
  CAST(CAST(floor(epoch(submitted_at) / 86400) AS BIGINT) - (d - DATE '1970-01-01') AS INTEGER) AS lag_days_actual
FROM dated
WHERE d IS NOT NULL AND epoch(submitted_at) > ((d - DATE '1970-01-01') + 90) * 86400
