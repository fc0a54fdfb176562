SELECT s.student_id, s.first_name, s.last_name, count(*) AS course_count
FROM grades g JOIN students s ON s.student_id = g.student_id
GROUP BY s.student_id, s.first_name, s.last_name
ORDER BY course_count DESC, s.student_id
LIMIT 1
