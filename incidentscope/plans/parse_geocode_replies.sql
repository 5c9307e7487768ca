-- Status and first-candidate coordinates of each stored geocoder reply.
-- Timestamps are returned as UTC wall-clock values.
SELECT address, requested_at AT TIME ZONE 'UTC' AS requested_at,
    CASE WHEN jb IS NULL THEN 'ERROR'
         WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0 THEN 'OK'
         WHEN json_type(jb) = 'ARRAY' THEN 'NOT_FOUND'
         ELSE 'ERROR' END AS status,
    CASE WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0
         THEN TRY_CAST(json_extract_string(jb, '$[0].lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(jb) = 'ARRAY' AND json_array_length(jb) > 0
         THEN TRY_CAST(json_extract_string(jb, '$[0].lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(jb) = 'OBJECT'
         THEN json_extract_string(jb, '$.error') END AS error
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM geocode_replies)
