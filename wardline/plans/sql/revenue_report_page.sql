-- The revenue report in pages of ten, with the number of all rows.
WITH report AS (
SELECT d.doctor_id,
       concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, '')) AS doctor_name,
       dep.department_name,
       CAST(count(b.bill_id) AS BIGINT) AS total_appointments,
       CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(20, 2)) AS total_revenue
FROM doctors d
LEFT JOIN departments dep ON dep.department_id = d.department_id
LEFT JOIN appointments a ON a.doctor_id = d.doctor_id
LEFT JOIN billing b ON b.appointment_id = a.appointment_id
GROUP BY d.doctor_id, d.first_name, d.last_name, dep.department_name
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC, doctor_id) AS r, count(*) OVER () AS total FROM report
)
SELECT CAST(ceil(r / 10.0) AS BIGINT) AS page, CAST((r - 1) % 10 + 1 AS INTEGER) AS position, doctor_id, doctor_name,
       department_name, total_appointments, total_revenue, 10 AS "limit", total
FROM numbered
