-- Patients whose full name contains "el" and email contains ".org", ignoring case.
SELECT * FROM patients
WHERE concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) ILIKE '%el%'
  AND email ILIKE '%.org%'
ORDER BY patient_id
