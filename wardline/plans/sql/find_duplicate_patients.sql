-- Patients sharing the normalised identity of a lower patient_id.
WITH k AS (
  SELECT patient_id, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l,
         coalesce(trim(phone), '') AS ph, date_of_birth AS dob
  FROM patients WHERE first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT patient_id, first_patient_id FROM (
  SELECT patient_id, min(patient_id) OVER (PARTITION BY f, l, ph, dob) AS first_patient_id FROM k
) WHERE patient_id > first_patient_id
