SELECT g.grade_id, g.student_id, s.first_name || ' ' || s.last_name AS student, c.course_name,
       g.midterm, g.final, g.score, g.status
FROM grades g JOIN students s ON s.student_id = g.student_id JOIN courses c ON c.course_id = g.course_id
