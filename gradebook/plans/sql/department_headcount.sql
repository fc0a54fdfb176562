SELECT d.department_name, count(*) AS student_count
FROM students s JOIN departments d ON d.department_id = s.department_id
GROUP BY d.department_name
