-- Per doctor: appointments of any status.
SELECT d.doctor_id, CAST(count(a.appointment_id) AS BIGINT) AS appointment_count
FROM doctors d LEFT JOIN appointments a ON a.doctor_id = d.doctor_id
GROUP BY d.doctor_id
