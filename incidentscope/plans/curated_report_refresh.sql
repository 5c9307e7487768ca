-- The ten count reports over the latest version of each report.
WITH latest AS (
  SELECT * FROM incident_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY submitted_at DESC) = 1
),
rows AS (
  SELECT i.state_code AS state, i.offence_code, trim(offence_label) AS offence, trim(location_label) AS location,
    trim(bias_label) AS bias, trim(offender_label) AS offender,
    CASE WHEN regexp_full_match(trim(master_year), '[0-9]+') THEN TRY_CAST(trim(master_year) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(substr(incident_date, 5, 2), '0[1-9]|1[0-2]')
         THEN strftime(make_date(2000, CAST(substr(incident_date, 5, 2) AS INTEGER), 1), '%b') END AS month
  FROM latest i
  LEFT JOIN offence_codes o ON i.offence_code = o.offence_code
  LEFT JOIN location_codes l ON i.location_code = l.location_code
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
  LEFT JOIN offender_codes f ON i.offender_race_code = f.offender_code
)
SELECT 'monthly_bias_counts' AS report, yr, month, NULL AS offence, NULL AS location, bias, NULL AS offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY yr, month, bias
UNION ALL
SELECT 'monthly_offence_counts' AS report, yr, month, offence, NULL AS location, NULL AS bias, NULL AS offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY yr, month, offence
UNION ALL
SELECT 'monthly_offender_counts' AS report, yr, month, NULL AS offence, NULL AS location, NULL AS bias, offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY yr, month, offender
UNION ALL
SELECT 'bias_offender_counts' AS report, NULL AS yr, NULL AS month, NULL AS offence, NULL AS location, bias, offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY bias, offender
UNION ALL
SELECT 'state_offender_counts' AS report, NULL AS yr, NULL AS month, NULL AS offence, NULL AS location, NULL AS bias, offender, state, count(offence_code) AS n
FROM rows GROUP BY state, offender
UNION ALL
SELECT 'offence_bias_counts' AS report, NULL AS yr, NULL AS month, offence, NULL AS location, bias, NULL AS offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY offence, bias
UNION ALL
SELECT 'offence_location_counts' AS report, NULL AS yr, NULL AS month, offence, location, NULL AS bias, NULL AS offender, NULL AS state, count(offence_code) AS n
FROM rows GROUP BY offence, location
UNION ALL
SELECT 'offence_state_counts' AS report, NULL AS yr, NULL AS month, offence, NULL AS location, NULL AS bias, NULL AS offender, state, count(offence_code) AS n
FROM rows GROUP BY offence, state
UNION ALL
SELECT 'bias_state_counts' AS report, NULL AS yr, NULL AS month, NULL AS offence, NULL AS location, bias, NULL AS offender, state, count(offence_code) AS n
FROM rows GROUP BY bias, state
UNION ALL
SELECT 'offence_location_state_counts' AS report, NULL AS yr, NULL AS month, offence, location, NULL AS bias, NULL AS offender, state, count(offence_code) AS n
FROM rows GROUP BY offence, location, state
