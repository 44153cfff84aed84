-- Every patient with its visits ordered by id, each with the doctor's name.
WITH v AS (
  SELECT a.patient_id,
         list(struct_pack(appointment_id := a.appointment_id,
                          doctor_name := concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')),
                          appointment_date := a.appointment_date,
                          appointment_time := a.appointment_time,
                          status := a.status) ORDER BY a.appointment_id) AS appointments
  FROM appointments a LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
  WHERE a.patient_id IS NOT NULL
  GROUP BY a.patient_id
)
SELECT p.*, coalesce(v.appointments, []) AS appointments
FROM patients p LEFT JOIN v ON v.patient_id = p.patient_id
