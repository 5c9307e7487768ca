-- Offences per bias and reporting year, with the change since the bias' previous year.
WITH counted AS (
  SELECT
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE WHEN substr(i.incident_date, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12') THEN CAST(substr(i.incident_date, 5, 2) AS INTEGER) END AS month_no,
    i.state_code AS state,
    trim(b.bias_label) AS bias
  FROM incident_reports i
  LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
  WHERE i.offence_code IS NOT NULL
),
cells AS (SELECT bias, yr, count(*) AS n FROM counted WHERE yr IS NOT NULL GROUP BY bias, yr)
SELECT bias, yr, n,
  lag(yr) OVER (PARTITION BY bias ORDER BY yr) AS prev_yr,
  lag(n) OVER (PARTITION BY bias ORDER BY yr) AS prev_n,
  n - lag(n) OVER (PARTITION BY bias ORDER BY yr) AS change
FROM cells
