-- Report ids submitted more than once: rows, distinct versions, first and last submission, changes.
-- Timestamps are returned as UTC wall-clock values.
WITH versions AS (SELECT DISTINCT * FROM incident_reports),
v AS (SELECT report_id, count(*) AS versions FROM versions GROUP BY report_id),
r AS (
  SELECT report_id, count(*) AS rows, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
    count(DISTINCT offence_code) + max(CASE WHEN offence_code IS NULL THEN 1 ELSE 0 END) >= 2 AS changed_offence,
    count(DISTINCT bias_code) + max(CASE WHEN bias_code IS NULL THEN 1 ELSE 0 END) >= 2 AS changed_bias
  FROM incident_reports GROUP BY report_id HAVING count(*) >= 2
)
SELECT r.report_id, r.rows, v.versions,
  r.first_submitted AT TIME ZONE 'UTC' AS first_submitted, r.last_submitted AT TIME ZONE 'UTC' AS last_submitted, r.changed_offence, r.changed_bias
FROM r JOIN v ON r.report_id = v.report_id
