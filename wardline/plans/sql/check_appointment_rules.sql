-- Stored visits against the future-slot, opening-hours and 30-minute rules (now 2024-01-15 12:00).
WITH a AS (
  SELECT appointment_id, doctor_id, appointment_date,
         CAST(epoch(CAST(appointment_time AS TIME)) AS BIGINT) AS s
  FROM appointments
)
SELECT appointment_id, 'not_future' AS rule FROM a
 WHERE CAST(appointment_date AS TIMESTAMP) + to_seconds(s) <= TIMESTAMP '2024-01-15 12:00:00'
UNION ALL SELECT appointment_id, 'outside_hours' FROM a WHERE s < 32400 OR s >= 61200
UNION ALL SELECT x.appointment_id, 'slot_conflict' FROM a x
 WHERE EXISTS (SELECT 1 FROM a y WHERE y.doctor_id = x.doctor_id AND y.appointment_date = x.appointment_date
               AND y.appointment_id <> x.appointment_id AND abs(y.s - x.s) < 1800)
