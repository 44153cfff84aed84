-- One row per doctor and specialization row, with the department name.
SELECT d.*, s.specialization, dep.department_name
FROM doctors d
LEFT JOIN doctor_specializations s ON s.doctor_id = d.doctor_id
LEFT JOIN departments dep ON dep.department_id = d.department_id
ORDER BY d.doctor_id, s.id NULLS LAST
