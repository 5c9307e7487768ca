WITH latest AS (
  SELECT report_id, agency_id, upper(trim(city, ' ')) AS place, state_code,
         CASE WHEN length(incident_date) = 8 AND length(translate(incident_date, '0123456789', '')) = 0
              THEN try_strptime(incident_date, '%Y%m%d') END AS day,
         offence_code AS c1, location_code AS c2, bias_code AS c3, offender_race_code AS c4
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY submitted_at DESC) AS k FROM incident_reports)
  WHERE k = 1
), first_version AS (
  SELECT report_id, submitted_at, offence_code AS f1, location_code AS f2, bias_code AS f3, offender_race_code AS f4
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY submitted_at) AS k FROM incident_reports)
  WHERE k = 1
), resubmitted AS (
  SELECT l.*, f.f1, f.f2, f.f3, f.f4 FROM latest l JOIN first_version f USING (report_id)
  WHERE report_id IN (SELECT report_id FROM incident_reports GROUP BY report_id HAVING count(DISTINCT submitted_at) > 1)
), m AS (
  SELECT (count(CASE WHEN c1 = f1 THEN 1 END) + 1) / (count(CASE WHEN c1 IS NOT NULL AND f1 IS NOT NULL THEN 1 END) + 2.0) AS m1,
         (count(CASE WHEN c2 = f2 THEN 1 END) + 1) / (count(CASE WHEN c2 IS NOT NULL AND f2 IS NOT NULL THEN 1 END) + 2.0) AS m2,
         (count(CASE WHEN c3 = f3 THEN 1 END) + 1) / (count(CASE WHEN c3 IS NOT NULL AND f3 IS NOT NULL THEN 1 END) + 2.0) AS m3,
         (count(CASE WHEN c4 = f4 THEN 1 END) + 1) / (count(CASE WHEN c4 IS NOT NULL AND f4 IS NOT NULL THEN 1 END) + 2.0) AS m4
  FROM resubmitted
), reports AS (
  SELECT * FROM latest WHERE place IS NOT NULL AND day IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL
    AND c3 IS NOT NULL AND c4 IS NOT NULL
), shares AS (
  SELECT report_id, agency_id, place, state_code, day, c1, c2, c3, c4,
         count(*) OVER (PARTITION BY c1) * 1.0 / count(*) OVER () AS s1, count(*) OVER (PARTITION BY c2) * 1.0 / count(*) OVER () AS s2,
         count(*) OVER (PARTITION BY c3) * 1.0 / count(*) OVER () AS s3, count(*) OVER (PARTITION BY c4) * 1.0 / count(*) OVER () AS s4
  FROM reports
), pairs AS (
  SELECT a.report_id AS report_a, b.report_id AS report_b,
         count(*) OVER (PARTITION BY a.day, a.state_code, a.place) AS candidates,
         CASE WHEN a.c1 = b.c1 THEN log2(m1 / a.s1) ELSE log2(1 - m1) END + CASE WHEN a.c2 = b.c2 THEN log2(m2 / a.s2) ELSE log2(1 - m2) END
         + CASE WHEN a.c3 = b.c3 THEN log2(m3 / a.s3) ELSE log2(1 - m3) END + CASE WHEN a.c4 = b.c4 THEN log2(m4 / a.s4) ELSE log2(1 - m4) END AS weight
  FROM shares a JOIN shares b ON a.day = b.day AND a.state_code = b.state_code AND a.place = b.place
    AND a.report_id < b.report_id AND a.agency_id <> b.agency_id
  CROSS JOIN m
)
SELECT report_a, report_b, candidates, weight - log2(candidates) AS score FROM pairs WHERE weight - log2(candidates) > 0
