-- The documented ad-hoc run: offences by year, month and bias for years after 2013.
WITH decoded AS (
  SELECT i.report_id,
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE substr(i.incident_date, 5, 2)
        WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' WHEN '03' THEN 'Mar' WHEN '04' THEN 'Apr'
        WHEN '05' THEN 'May' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' WHEN '08' THEN 'Aug'
        WHEN '09' THEN 'Sep' WHEN '10' THEN 'Oct' WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dec'
      END AS month,
    i.city, i.state_code AS state, i.offence_code, i.location_code,
    i.offender_race_code AS offender_code, i.bias_code,
    trim(o.offence_label) AS offence,
    trim(l.location_label) AS location,
    trim(b.bias_label) AS bias,
    trim(g.offender_label) AS offender
  FROM incident_reports i
  LEFT JOIN offence_codes o ON i.offence_code = o.offence_code
  LEFT JOIN location_codes l ON i.location_code = l.location_code
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
  LEFT JOIN offender_codes g ON i.offender_race_code = g.offender_code
)
SELECT yr, month, bias, count(offence_code) AS n FROM decoded WHERE yr > 2013 GROUP BY yr, month, bias
