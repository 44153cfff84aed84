-- Patients whose gender matches the case-sensitive pattern Male.
SELECT * FROM patients WHERE gender LIKE 'Male'
