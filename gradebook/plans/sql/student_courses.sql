SELECT g.grade_id, g.student_id, s.first_name, s.last_name, c.course_name
FROM grades g JOIN students s ON s.student_id = g.student_id JOIN courses c ON c.course_id = g.course_id
