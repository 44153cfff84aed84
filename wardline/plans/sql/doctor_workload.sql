-- Per doctor and specialization row: distinct patients and visit counts (counts repeat per row).
WITH v AS (
  SELECT doctor_id,
         count(DISTINCT patient_id) AS unique_patients,
         count(*) AS total_appointments,
         count(*) FILTER (WHERE lower(status) = 'completed') AS completed_appointments,
         count(*) FILTER (WHERE lower(status) = 'scheduled') AS scheduled_appointments
  FROM appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id
)
SELECT d.doctor_id,
       concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name,
       dep.department_name,
       s.specialization,
       CAST(coalesce(max(v.unique_patients), 0) AS BIGINT) AS unique_patients,
       CAST(coalesce(sum(v.total_appointments), 0) AS BIGINT) AS total_appointments,
       CAST(coalesce(sum(v.completed_appointments), 0) AS BIGINT) AS completed_appointments,
       CAST(coalesce(sum(v.scheduled_appointments), 0) AS BIGINT) AS scheduled_appointments
FROM doctors d
LEFT JOIN departments dep ON dep.department_id = d.department_id
LEFT JOIN doctor_specializations s ON s.doctor_id = d.doctor_id
LEFT JOIN v ON v.doctor_id = d.doctor_id
GROUP BY d.doctor_id, d.first_name, d.last_name, dep.department_name, s.specialization
ORDER BY total_appointments DESC, doctor_name, d.doctor_id, s.specialization
