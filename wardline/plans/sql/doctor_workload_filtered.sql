-- Workload in January 2024 of doctors with an o in their name and er in their department's, in pages of ten.
WITH v AS (
  SELECT doctor_id,
         count(DISTINCT patient_id) AS unique_patients,
         count(*) AS total_appointments,
         count(*) FILTER (WHERE lower(status) = 'completed') AS completed_appointments,
         count(*) FILTER (WHERE lower(status) = 'scheduled') AS scheduled_appointments
  FROM appointments
  WHERE doctor_id IS NOT NULL AND appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY doctor_id
), workload AS (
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
JOIN v ON v.doctor_id = d.doctor_id
WHERE dep.department_name ILIKE '%er%'
  AND concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) ILIKE '%o%'
GROUP BY d.doctor_id, d.first_name, d.last_name, dep.department_name, s.specialization
)
SELECT *, CAST(ceil(row_number() OVER (ORDER BY total_appointments DESC, doctor_name, doctor_id, specialization NULLS LAST)
                    / 10.0) AS BIGINT) AS page,
       count(*) OVER () AS total
FROM workload
