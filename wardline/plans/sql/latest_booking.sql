-- For each distinct requested booking slot, the stored appointment with the highest id in it.
WITH req AS (
  SELECT body FROM api_requests
  WHERE kind = 'add_appointment' AND json_valid(body) AND json_type(body) = 'OBJECT'
), slots AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(json_extract_string(body, '$.patient_id'), '\s*-?[0-9]+\s*')
         THEN TRY_CAST(trim(json_extract_string(body, '$.patient_id')) AS BIGINT) END AS patient_id,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.doctor_id'), '\s*-?[0-9]+\s*')
         THEN TRY_CAST(trim(json_extract_string(body, '$.doctor_id')) AS BIGINT) END AS doctor_id,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.appointment_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(body, '$.appointment_date') AS DATE) END AS appointment_date,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.appointment_time'), '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN json_extract_string(body, '$.appointment_time') || ':00'
         WHEN regexp_full_match(json_extract_string(body, '$.appointment_time'), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN json_extract_string(body, '$.appointment_time') END AS appointment_time
  FROM req
)
SELECT s.patient_id, s.doctor_id, s.appointment_date, s.appointment_time,
       a.appointment_id, a.status, a.reason_for_visit, a.created_at
FROM slots s
JOIN appointments a ON a.patient_id = s.patient_id AND a.doctor_id = s.doctor_id
 AND a.appointment_date = s.appointment_date AND a.appointment_time = s.appointment_time
QUALIFY row_number() OVER (PARTITION BY s.patient_id, s.doctor_id, s.appointment_date, s.appointment_time
                           ORDER BY a.appointment_id DESC) = 1
