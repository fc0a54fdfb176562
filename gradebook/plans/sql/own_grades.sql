SELECT g.grade_id, g.student_id, c.course_name, g.midterm, g.final, g.score, g.status
FROM grades g JOIN students s ON s.student_id = g.student_id JOIN courses c ON c.course_id = g.course_id
WHERE g.student_id IN (SELECT student_id FROM accounts WHERE user_name = (SELECT user_name FROM accounts WHERE student_id = (SELECT student_id FROM grades WHERE student_id IS NOT NULL GROUP BY student_id ORDER BY count(*) DESC, student_id LIMIT 1) ORDER BY user_id LIMIT 1) AND student_id IS NOT NULL)
