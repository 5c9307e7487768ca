-- First 20 rows of the monthly bias report after 2013, largest counts first.
WITH decoded AS (
  SELECT
    CASE WHEN regexp_full_match(trim(i.master_year), '[0-9]+')
         THEN TRY_CAST(trim(i.master_year) AS INTEGER) END AS yr,
    CASE substr(i.incident_date, 5, 2)
        WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' WHEN '03' THEN 'Mar' WHEN '04' THEN 'Apr'
        WHEN '05' THEN 'May' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' WHEN '08' THEN 'Aug'
        WHEN '09' THEN 'Sep' WHEN '10' THEN 'Oct' WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dec'
      END AS month,
    i.offence_code, trim(b.bias_label) AS bias
  FROM incident_reports i LEFT JOIN bias_codes b ON i.bias_code = b.bias_code
),
report AS (
  SELECT yr, month, bias, count(offence_code) AS n FROM decoded WHERE yr > 2013 GROUP BY yr, month, bias
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, yr ASC NULLS LAST, month ASC NULLS LAST, bias ASC NULLS LAST) AS INTEGER) AS row_no,
  yr, month, bias, n
FROM report
ORDER BY n DESC, yr ASC NULLS LAST, month ASC NULLS LAST, bias ASC NULLS LAST
LIMIT 20
