SELECT s.student_id, s.first_name, s.last_name, d.department_name, d.faculty_name
FROM students s JOIN departments d ON d.department_id = s.department_id
