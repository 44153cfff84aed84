-- Page (50 rows each) and position of every patient in id order, with totals.
SELECT patient_id,
       CAST(ceil(rn / 50.0) AS BIGINT) AS page,
       CAST(((rn - 1) % 50) + 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS BIGINT) AS total,
       CAST(greatest(1, ceil(count(*) OVER () / 50.0)) AS BIGINT) AS total_pages
FROM (SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS rn FROM patients)
