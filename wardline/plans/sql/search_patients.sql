-- Patients whose full name contains "ka", with the earliest non-cancelled visit at or after now.
WITH nxt AS (
  SELECT patient_id, min(struct_pack(d := appointment_date, t := appointment_time)) AS n
  FROM appointments
  WHERE lower(status) <> 'cancelled' AND appointment_date IS NOT NULL AND appointment_time IS NOT NULL
    AND CAST(appointment_date AS TIMESTAMP) + CAST(appointment_time AS INTERVAL) >= TIMESTAMP '2024-01-15 12:00:00'
  GROUP BY patient_id
)
SELECT p.patient_id, p.first_name, p.last_name, p.phone, p.email,
       nxt.n.d AS next_appointment_date, nxt.n.t AS next_appointment_time
FROM patients p LEFT JOIN nxt ON nxt.patient_id = p.patient_id
WHERE concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) ILIKE '%ka%'
ORDER BY p.first_name NULLS LAST, p.last_name NULLS LAST, p.patient_id
