-- Visits that clash with a lower-id visit of the same doctor and day under 1800 s away.
WITH a AS (
  SELECT appointment_id, doctor_id, appointment_date,
         CAST(epoch(CAST(appointment_time AS TIME)) AS BIGINT) AS s
  FROM appointments
)
SELECT CAST(count(*) AS BIGINT) AS appointments_to_delete FROM a x
WHERE EXISTS (SELECT 1 FROM a y WHERE y.doctor_id = x.doctor_id AND y.appointment_date = x.appointment_date
              AND y.appointment_id < x.appointment_id AND abs(y.s - x.s) < 1800)
