-- January 2024 bills with the names of their visit's patient and doctor.
SELECT b.bill_id, b.appointment_id, b.consultation_fee, b.medicine_charges, b.lab_charges,
       b.total_amount, b.payment_status, b.payment_method, b.bill_date,
       concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) AS patient_name,
       concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name
FROM billing b
LEFT JOIN appointments a ON a.appointment_id = b.appointment_id
LEFT JOIN patients p ON p.patient_id = a.patient_id
LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
WHERE CAST(b.bill_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
ORDER BY b.bill_id
