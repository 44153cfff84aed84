-- Prescriptions where the visit id, medication, dosage or a name contains "pril".
SELECT x.prescription_id, x.appointment_id, x.medication_name, x.dosage, x.frequency,
       x.duration_days, x.notes, x.issued_date, x.patient_name, x.doctor_name
FROM (
  SELECT r.*,
         concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) AS patient_name,
         concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name
  FROM prescriptions r
  LEFT JOIN appointments a ON a.appointment_id = r.appointment_id
  LEFT JOIN patients p ON p.patient_id = a.patient_id
  LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
) x
WHERE coalesce(CAST(x.appointment_id AS VARCHAR) ILIKE '%pril%', false)
   OR coalesce(x.medication_name ILIKE '%pril%', false)
   OR coalesce(x.dosage ILIKE '%pril%', false)
   OR x.patient_name ILIKE '%pril%'
   OR x.doctor_name ILIKE '%pril%'
ORDER BY x.prescription_id
