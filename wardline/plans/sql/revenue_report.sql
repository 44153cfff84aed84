-- Per doctor: number of bills of its appointments and the sum of their totals.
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
ORDER BY total_revenue DESC, d.doctor_id
