-- Per availability probe: the doctor's non-cancelled booked times that day (HH:mm) and whether
-- the probed time is at least 1800 s from all of them.
WITH req AS (
  SELECT request_seq, body FROM api_requests
  WHERE kind = 'check_availability' AND json_valid(body) AND json_type(body) = 'OBJECT'
), raw AS (
  SELECT request_seq,
         json_extract_string(body, '$.doctor_id') AS d, json_extract_string(body, '$.appointment_date') AS dt,
         json_extract_string(body, '$.appointment_time') AS t,
         json_extract_string(body, '$.patient_id') AS p, json_extract_string(body, '$.appointment_id') AS a,
         json_extract_string(body, '$.department_id') AS dep, json_extract_string(body, '$.date_of_birth') AS dob,
         json_extract_string(body, '$.consultation_fee') AS f1, json_extract_string(body, '$.medicine_charges') AS f2,
         json_extract_string(body, '$.lab_charges') AS f3
  FROM req
), probes AS (
  SELECT request_seq, CAST(trim(d) AS BIGINT) AS doctor_id, CAST(dt AS DATE) AS appointment_date,
         CASE WHEN length(t) = 5 THEN t || ':00' ELSE t END AS appointment_time
  FROM raw
  WHERE regexp_full_match(d, '\s*-?[0-9]+\s*')
    AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
    AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
    AND (p IS NULL OR regexp_full_match(p, '\s*-?[0-9]+\s*'))
    AND (a IS NULL OR regexp_full_match(a, '\s*-?[0-9]+\s*'))
    AND (dep IS NULL OR regexp_full_match(dep, '\s*-?[0-9]+\s*'))
    AND (dob IS NULL OR (regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dob AS DATE) IS NOT NULL))
    AND f1 IS NULL AND f2 IS NULL AND f3 IS NULL
)
SELECT p.request_seq, p.doctor_id, p.appointment_date, p.appointment_time,
       coalesce(list(substr(a.appointment_time, 1, 5) ORDER BY substr(a.appointment_time, 1, 5) NULLS LAST)
                FILTER (WHERE a.appointment_id IS NOT NULL), []) AS booked_slots,
       NOT coalesce(bool_or(abs(epoch(CAST(a.appointment_time AS TIME)) - epoch(CAST(p.appointment_time AS TIME))) < 1800), false) AS is_available
FROM probes p
LEFT JOIN appointments a ON a.doctor_id = p.doctor_id AND a.appointment_date = p.appointment_date
 AND lower(a.status) <> 'cancelled'
GROUP BY p.request_seq, p.doctor_id, p.appointment_date, p.appointment_time
