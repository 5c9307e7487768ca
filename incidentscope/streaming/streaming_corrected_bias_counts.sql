-- Offences by reporting year, month and bias, each report once in its latest version.
-- n counts reports with an offence code; null keys form their own groups.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY submitted_at DESC) AS k FROM incident_reports)
  WHERE k = 1
), decoded AS (
  SELECT
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE substr(i.incident_date, 5, 2)
        WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' WHEN '03' THEN 'Mar' WHEN '04' THEN 'Apr'
        WHEN '05' THEN 'May' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' WHEN '08' THEN 'Aug'
        WHEN '09' THEN 'Sep' WHEN '10' THEN 'Oct' WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dec'
      END AS month,
    i.offence_code,
    trim(b.bias_label) AS bias
  FROM latest i
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
)
SELECT yr, month, bias, count(offence_code) AS n
FROM decoded
GROUP BY yr, month, bias
