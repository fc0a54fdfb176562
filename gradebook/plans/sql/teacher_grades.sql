SELECT tc.teacher_id, g.grade_id, g.student_id, s.first_name, s.last_name, c.course_name, g.midterm, g.final, g.score, g.status
FROM teacher_courses tc JOIN courses c ON c.course_id = tc.course_id JOIN grades g ON g.course_id = tc.course_id
JOIN students s ON s.student_id = g.student_id
