-- Bias counts of each year at its first release (1 July of the next year) and now, and what moved them.
WITH versions AS (
  SELECT DISTINCT report_id, submitted_at AT TIME ZONE 'UTC' AS submitted_at, offence_code IS NOT NULL AS counts,
    CASE WHEN regexp_full_match(trim(master_year), '[0-9]{4}') THEN CAST(trim(master_year) AS INTEGER) END AS yr,
    trim(bias_label) AS bias
  FROM incident_reports LEFT JOIN bias_codes USING (bias_code)
),
years AS (SELECT DISTINCT yr FROM versions WHERE yr IS NOT NULL),
final AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY submitted_at DESC) = 1),
first AS (
  SELECT y.yr AS release, v.* FROM versions v JOIN years y ON v.submitted_at < make_timestamp(y.yr + 1, 7, 1, 0, 0, 0)
  QUALIFY row_number() OVER (PARTITION BY y.yr, report_id ORDER BY submitted_at DESC) = 1
),
moves AS (
  SELECT coalesce(a.yr, b.yr) AS yr, CASE WHEN a.report_id IS NULL THEN b.bias ELSE a.bias END AS bias,
    a.report_id IS NOT NULL AS is_first, b.report_id IS NOT NULL AS is_final,
    NOT EXISTS (SELECT 1 FROM first f WHERE f.release = b.yr AND f.report_id = b.report_id) AS is_new
  FROM (SELECT * FROM first WHERE counts AND yr = release) a
  FULL JOIN (SELECT * FROM final WHERE counts AND yr IS NOT NULL) b
    ON a.report_id = b.report_id AND a.yr = b.yr AND a.bias IS NOT DISTINCT FROM b.bias
)
SELECT yr, bias, count_if(is_first) AS first_n, count_if(is_final) AS final_n, count_if(is_final AND is_new) AS late,
  count_if(is_final AND NOT is_first AND NOT is_new) AS moved_in, count_if(is_first AND NOT is_final) AS moved_out
FROM moves GROUP BY yr, bias
