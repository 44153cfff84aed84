-- Per doctor: consultation fees of bills for visits whose lower-cased status is completed.
SELECT d.doctor_id,
       CAST(coalesce(sum(b.consultation_fee), 0) AS DECIMAL(20, 2)) AS revenue
FROM doctors d
LEFT JOIN appointments a ON a.doctor_id = d.doctor_id AND lower(a.status) = 'completed'
LEFT JOIN billing b ON b.appointment_id = a.appointment_id
GROUP BY d.doctor_id
