-- One row per offence, one count column per calendar month, over all years.
WITH counted AS (
  SELECT
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE WHEN substr(i.incident_date, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12') THEN CAST(substr(i.incident_date, 5, 2) AS INTEGER) END AS month_no,
    CASE substr(i.incident_date, 5, 2)
        WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' WHEN '03' THEN 'Mar' WHEN '04' THEN 'Apr'
        WHEN '05' THEN 'May' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' WHEN '08' THEN 'Aug'
        WHEN '09' THEN 'Sep' WHEN '10' THEN 'Oct' WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dec'
      END AS month,
    i.state_code AS state,
    trim(o.offence_label) AS offence,
    trim(l.location_label) AS location,
    trim(b.bias_label) AS bias,
    trim(g.offender_label) AS offender
  FROM incident_reports i
  LEFT JOIN offence_codes o ON i.offence_code = o.offence_code
  LEFT JOIN location_codes l ON i.location_code = l.location_code
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
  LEFT JOIN offender_codes g ON i.offender_race_code = g.offender_code
  WHERE i.offence_code IS NOT NULL
)
SELECT offence,
  count(*) FILTER (WHERE month = 'Jan') AS Jan,
  count(*) FILTER (WHERE month = 'Feb') AS Feb,
  count(*) FILTER (WHERE month = 'Mar') AS Mar,
  count(*) FILTER (WHERE month = 'Apr') AS Apr,
  count(*) FILTER (WHERE month = 'May') AS May,
  count(*) FILTER (WHERE month = 'Jun') AS Jun,
  count(*) FILTER (WHERE month = 'Jul') AS Jul,
  count(*) FILTER (WHERE month = 'Aug') AS Aug,
  count(*) FILTER (WHERE month = 'Sep') AS Sep,
  count(*) FILTER (WHERE month = 'Oct') AS Oct,
  count(*) FILTER (WHERE month = 'Nov') AS Nov,
  count(*) FILTER (WHERE month = 'Dec') AS Dec
FROM counted WHERE month IS NOT NULL GROUP BY offence
