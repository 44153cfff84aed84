-- One row per row and violated column check rule; NULL passes.
SELECT 'appointments' AS table_name, appointment_id AS row_id, 'status' AS rule FROM appointments
 WHERE lower(status) NOT IN ('scheduled', 'completed', 'cancelled')
UNION ALL SELECT 'appointments', appointment_id, 'appointment_time' FROM appointments
 WHERE CAST(appointment_time AS TIME) < TIME '09:00:00' OR CAST(appointment_time AS TIME) >= TIME '17:00:00'
UNION ALL SELECT 'patients', patient_id, 'gender' FROM patients WHERE lower(gender) NOT IN ('male', 'female')
UNION ALL SELECT 'patients', patient_id, 'blood_group' FROM patients
 WHERE blood_group NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')
UNION ALL SELECT 'billing', bill_id, 'payment_status' FROM billing WHERE lower(payment_status) NOT IN ('paid', 'pending')
UNION ALL SELECT 'billing', bill_id, 'payment_method' FROM billing WHERE lower(payment_method) NOT IN ('cash', 'card', 'upi')
UNION ALL SELECT 'billing', bill_id, 'consultation_fee' FROM billing WHERE consultation_fee < 0
UNION ALL SELECT 'billing', bill_id, 'medicine_charges' FROM billing WHERE medicine_charges < 0
UNION ALL SELECT 'billing', bill_id, 'lab_charges' FROM billing WHERE lab_charges < 0
UNION ALL SELECT 'billing', bill_id, 'total_amount' FROM billing WHERE total_amount < 0
UNION ALL SELECT 'doctors', doctor_id, 'years_of_experience' FROM doctors
 WHERE years_of_experience < 0 OR years_of_experience > 60
UNION ALL SELECT 'prescriptions', prescription_id, 'duration_days' FROM prescriptions WHERE duration_days <= 0
