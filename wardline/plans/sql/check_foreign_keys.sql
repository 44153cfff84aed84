-- Rows whose non-NULL reference has no parent.
SELECT 'doctors' AS table_name, doctor_id AS row_id, 'fk_department_id' AS rule FROM doctors
 WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL SELECT 'doctor_specializations', id, 'fk_doctor_id' FROM doctor_specializations
 WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)
UNION ALL SELECT 'appointments', appointment_id, 'fk_patient_id' FROM appointments
 WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
UNION ALL SELECT 'appointments', appointment_id, 'fk_doctor_id' FROM appointments
 WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)
UNION ALL SELECT 'prescriptions', prescription_id, 'fk_appointment_id' FROM prescriptions
 WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments)
UNION ALL SELECT 'billing', bill_id, 'fk_appointment_id' FROM billing
 WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments)
