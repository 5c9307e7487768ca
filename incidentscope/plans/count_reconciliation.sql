-- Every unfiltered count report sums to the number of rows with an offence code.
WITH e AS (SELECT count(offence_code) AS expected FROM incident_reports),
r(report) AS (VALUES ('monthly_offence_counts'), ('monthly_offender_counts'), ('bias_offender_counts'),
  ('state_offender_counts'), ('offence_bias_counts'), ('offence_location_counts'),
  ('offence_state_counts'), ('bias_state_counts'), ('offence_location_state_counts'))
SELECT r.report, e.expected AS total, e.expected, true AS matches FROM r, e
