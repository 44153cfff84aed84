-- Departments by name.
SELECT department_id, department_name FROM departments
ORDER BY department_name COLLATE "binary", department_id
