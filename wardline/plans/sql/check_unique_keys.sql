-- Rows with a NULL or shared primary key; rows sharing a complete unique key.
WITH pk AS (
  SELECT 'departments' AS t, department_id AS k FROM departments
  UNION ALL SELECT 'patients', patient_id FROM patients
  UNION ALL SELECT 'doctors', doctor_id FROM doctors
  UNION ALL SELECT 'doctor_specializations', id FROM doctor_specializations
  UNION ALL SELECT 'appointments', appointment_id FROM appointments
  UNION ALL SELECT 'prescriptions', prescription_id FROM prescriptions
  UNION ALL SELECT 'billing', bill_id FROM billing
)
SELECT t AS table_name, k AS row_id, 'primary_key' AS rule FROM (
  SELECT t, k, count(*) OVER (PARTITION BY t, k) AS n FROM pk
) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'doctors', doctor_id, 'unique_license_number' FROM (
  SELECT doctor_id, license_number, count(*) OVER (PARTITION BY license_number) AS n FROM doctors
) WHERE license_number IS NOT NULL AND n > 1
UNION ALL
SELECT 'billing', bill_id, 'unique_appointment_id' FROM (
  SELECT bill_id, appointment_id, count(*) OVER (PARTITION BY appointment_id) AS n FROM billing
) WHERE appointment_id IS NOT NULL AND n > 1
UNION ALL
SELECT 'prescriptions', prescription_id, 'unique_appointment_id' FROM (
  SELECT prescription_id, appointment_id, count(*) OVER (PARTITION BY appointment_id) AS n FROM prescriptions
) WHERE appointment_id IS NOT NULL AND n > 1
UNION ALL
SELECT 'doctor_specializations', id, 'unique_doctor_id_specialization' FROM (
  SELECT id, doctor_id, specialization, count(*) OVER (PARTITION BY doctor_id, specialization) AS n
  FROM doctor_specializations
) WHERE doctor_id IS NOT NULL AND specialization IS NOT NULL AND n > 1
UNION ALL
SELECT 'appointments', appointment_id, 'unique_doctor_id_appointment_date_appointment_time' FROM (
  SELECT appointment_id, doctor_id, appointment_date, appointment_time,
         count(*) OVER (PARTITION BY doctor_id, appointment_date, appointment_time) AS n
  FROM appointments
) WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL AND appointment_time IS NOT NULL AND n > 1
