SELECT d.department_id, d.department_name, s.student_id, s.first_name, s.last_name, g.grade_id, c.course_name, g.score, g.status
FROM departments d LEFT JOIN students s ON s.department_id = d.department_id
LEFT JOIN grades g ON g.student_id = s.student_id LEFT JOIN courses c ON c.course_id = g.course_id
