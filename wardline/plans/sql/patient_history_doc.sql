-- Every patient with the whole rows of its visits ordered by id.
WITH v AS (
  SELECT patient_id,
         list(struct_pack(appointment_id := appointment_id, patient_id := patient_id,
                          doctor_id := doctor_id, appointment_date := appointment_date,
                          appointment_time := appointment_time, status := status,
                          reason_for_visit := reason_for_visit, created_at := created_at)
              ORDER BY appointment_id) AS appointments
  FROM appointments WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT p.*, coalesce(v.appointments, []) AS appointments
FROM patients p LEFT JOIN v ON v.patient_id = p.patient_id
