-- Appointments whose patient and doctor both exist.
SELECT a.appointment_id FROM appointments a
WHERE a.patient_id IN (SELECT patient_id FROM patients)
  AND a.doctor_id IN (SELECT doctor_id FROM doctors)
ORDER BY a.appointment_id
