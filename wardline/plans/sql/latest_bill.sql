-- Per appointment, the bill with the highest bill_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY bill_id DESC) AS rn
  FROM billing WHERE appointment_id IS NOT NULL
) WHERE rn = 1
