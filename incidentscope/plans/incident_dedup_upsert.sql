-- The latest submission of each report id.
-- Timestamps are returned as UTC wall-clock values.
SELECT DISTINCT report_id, agency_id, master_year, incident_date, city, state_code, population,
  offence_code, location_code, offender_race_code, bias_code, victim_count,
  submitted_at AT TIME ZONE 'UTC' AS submitted_at, source_file FROM (
  SELECT *, max(submitted_at) OVER (PARTITION BY report_id) AS latest FROM incident_reports
) WHERE submitted_at = latest
