-- Per appointment, the prescription with the highest prescription_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY prescription_id DESC) AS rn
  FROM prescriptions WHERE appointment_id IS NOT NULL
) WHERE rn = 1
