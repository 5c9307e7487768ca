-- The four code tables as one lookup with raw and trimmed labels.
SELECT 'offence' AS lookup, offence_code AS code, offence_label AS raw_label, trim(offence_label) AS label FROM offence_codes
UNION ALL SELECT 'location', location_code, location_label, trim(location_label) FROM location_codes
UNION ALL SELECT 'bias', bias_code, bias_label, trim(bias_label) FROM bias_codes
UNION ALL SELECT 'offender', offender_code, offender_label, trim(offender_label) FROM offender_codes
