-- Incident codes missing from their code table, with their row counts.
SELECT 'offence' AS lookup, offence_code AS code, count(*) AS rows FROM incident_reports
WHERE offence_code IS NOT NULL AND offence_code NOT IN (SELECT offence_code FROM offence_codes) GROUP BY offence_code
UNION ALL
SELECT 'location', location_code, count(*) FROM incident_reports
WHERE location_code IS NOT NULL AND location_code NOT IN (SELECT location_code FROM location_codes) GROUP BY location_code
UNION ALL
SELECT 'bias', bias_code, count(*) FROM incident_reports
WHERE bias_code IS NOT NULL AND bias_code NOT IN (SELECT bias_code FROM bias_codes) GROUP BY bias_code
UNION ALL
SELECT 'offender', offender_race_code, count(*) FROM incident_reports
WHERE offender_race_code IS NOT NULL AND offender_race_code NOT IN (SELECT offender_code FROM offender_codes) GROUP BY offender_race_code
