-- Per incident month: rows, rows arriving more than 90 days after the incident day, worst lag.
WITH dated AS (
  SELECT CASE WHEN length(incident_date) = 8 AND regexp_full_match(incident_date, '[0-9]{8}') THEN CAST(try_strptime(incident_date, '%Y%m%d') AS DATE) END AS d, submitted_at FROM incident_reports
)
SELECT CAST(year(d) AS INTEGER) AS incident_year, CAST(month(d) AS INTEGER) AS incident_month,
  count(*) AS rows,
  count(*) FILTER (WHERE epoch(submitted_at) > ((d - DATE '1970-01-01') + 90) * 86400) AS late_rows,
  CAST(max(CAST(floor(epoch(submitted_at) / 86400) AS BIGINT) - (d - DATE '1970-01-01')) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE epoch(submitted_at) > ((d - DATE '1970-01-01') + 90) * 86400) / count(*) AS share_late
FROM dated WHERE d IS NOT NULL
GROUP BY ALL
