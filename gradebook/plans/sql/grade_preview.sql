SELECT g.grade_id, s.first_name, s.last_name, c.course_name, g.score, g.status
FROM grades g JOIN students s ON s.student_id = g.student_id JOIN courses c ON c.course_id = g.course_id
ORDER BY g.grade_id
LIMIT 10
