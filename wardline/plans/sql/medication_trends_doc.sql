-- Per medication name: prescriptions and distinct copied patient and doctor ids.
SELECT medication_name, CAST(count(*) AS BIGINT) AS frequency,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
       CAST(count(DISTINCT doctor_id) AS BIGINT) AS unique_doctors
FROM prescriptions GROUP BY medication_name
ORDER BY frequency DESC, medication_name NULLS LAST
