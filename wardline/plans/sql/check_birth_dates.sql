-- Patients born after 2024-01-15.
SELECT patient_id, date_of_birth FROM patients WHERE date_of_birth > DATE '2024-01-15'
