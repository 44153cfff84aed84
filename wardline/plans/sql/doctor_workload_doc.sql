-- Per doctor: specialization of its lowest-id row and exactly-cased visit counts.
WITH v AS (
  SELECT doctor_id,
         count(DISTINCT patient_id) AS unique_patients,
         count(*) AS total_appointments,
         count(*) FILTER (WHERE status = 'Completed') AS completed_appointments,
         count(*) FILTER (WHERE status = 'Scheduled') AS scheduled_appointments
  FROM appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id
), s AS (
  SELECT doctor_id, arg_min_null(specialization, id) AS specialization
  FROM doctor_specializations GROUP BY doctor_id
)
SELECT d.doctor_id,
       concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name,
       s.specialization,
       CAST(coalesce(v.unique_patients, 0) AS BIGINT) AS unique_patients,
       CAST(coalesce(v.total_appointments, 0) AS BIGINT) AS total_appointments,
       CAST(coalesce(v.completed_appointments, 0) AS BIGINT) AS completed_appointments,
       CAST(coalesce(v.scheduled_appointments, 0) AS BIGINT) AS scheduled_appointments
FROM doctors d
LEFT JOIN s ON s.doctor_id = d.doctor_id
LEFT JOIN v ON v.doctor_id = d.doctor_id
ORDER BY total_appointments DESC, d.doctor_id
