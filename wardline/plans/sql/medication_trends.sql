-- Prescriptions per medication name as stored.
SELECT medication_name, CAST(count(*) AS BIGINT) AS frequency
FROM prescriptions GROUP BY medication_name
ORDER BY frequency DESC, medication_name NULLS LAST
