-- Doctors' availability on 2024-01-20 at 10:00: one row per specialization row and conflicting visit.
SELECT d.doctor_id, d.first_name, d.last_name, d.department_id, dep.department_name,
       s.specialization, a.appointment_id IS NULL AS is_available
FROM doctors d
LEFT JOIN doctor_specializations s ON s.doctor_id = d.doctor_id
LEFT JOIN departments dep ON dep.department_id = d.department_id
LEFT JOIN appointments a
  ON a.doctor_id = d.doctor_id AND a.appointment_date = DATE '2024-01-20'
 AND lower(a.status) <> 'cancelled'
 AND abs(epoch(CAST(a.appointment_time AS TIME)) - epoch(TIME '10:00:00')) < 1800
ORDER BY d.first_name NULLS LAST, d.last_name NULLS LAST, d.doctor_id
