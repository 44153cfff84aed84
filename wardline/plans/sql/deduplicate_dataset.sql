-- Rows removed by deduplication: duplicate licences with their cascade, then duplicate bills,
-- prescriptions and specialization pairs on what remains.
WITH dup_doc AS (
  SELECT doctor_id FROM (
    SELECT doctor_id, min(doctor_id) OVER (PARTITION BY license_number) AS lowest
    FROM doctors WHERE license_number IS NOT NULL) WHERE doctor_id > lowest
),
c_spec AS (SELECT id FROM doctor_specializations WHERE doctor_id IN (SELECT doctor_id FROM dup_doc)),
c_visit AS (SELECT appointment_id FROM appointments WHERE doctor_id IN (SELECT doctor_id FROM dup_doc)),
c_rx AS (SELECT prescription_id FROM prescriptions WHERE appointment_id IN (SELECT appointment_id FROM c_visit)),
c_bill AS (SELECT bill_id FROM billing WHERE appointment_id IN (SELECT appointment_id FROM c_visit)),
b1 AS (SELECT * FROM billing WHERE bill_id NOT IN (SELECT bill_id FROM c_bill)),
r1 AS (SELECT * FROM prescriptions WHERE prescription_id NOT IN (SELECT prescription_id FROM c_rx)),
s1 AS (SELECT * FROM doctor_specializations WHERE id NOT IN (SELECT id FROM c_spec)),
d_bill AS (SELECT bill_id FROM (SELECT bill_id, min(bill_id) OVER (PARTITION BY appointment_id) AS lowest
           FROM b1 WHERE appointment_id IS NOT NULL) WHERE bill_id > lowest),
d_rx AS (SELECT prescription_id FROM (SELECT prescription_id, min(prescription_id) OVER (PARTITION BY appointment_id) AS lowest
         FROM r1 WHERE appointment_id IS NOT NULL) WHERE prescription_id > lowest),
d_spec AS (SELECT id FROM (SELECT id, min(id) OVER (PARTITION BY doctor_id, specialization) AS lowest FROM s1)
           WHERE id > lowest)
SELECT 'doctors' AS table_name, doctor_id AS row_id, 'duplicate' AS reason FROM dup_doc
UNION ALL SELECT 'doctor_specializations', id, 'cascade' FROM c_spec
UNION ALL SELECT 'appointments', appointment_id, 'cascade' FROM c_visit
UNION ALL SELECT 'prescriptions', prescription_id, 'cascade' FROM c_rx
UNION ALL SELECT 'billing', bill_id, 'cascade' FROM c_bill
UNION ALL SELECT 'billing', bill_id, 'duplicate' FROM d_bill
UNION ALL SELECT 'prescriptions', prescription_id, 'duplicate' FROM d_rx
UNION ALL SELECT 'doctor_specializations', id, 'duplicate' FROM d_spec
