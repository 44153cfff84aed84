-- January 2024 appointments with patient and doctor names.
SELECT a.*,
       concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) AS patient_name,
       concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name
FROM appointments a
LEFT JOIN patients p ON p.patient_id = a.patient_id
LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
ORDER BY a.appointment_date, a.appointment_time NULLS LAST, a.appointment_id
