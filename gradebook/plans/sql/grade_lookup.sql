SELECT * FROM grades WHERE student_id = (SELECT student_id FROM grades WHERE student_id IS NOT NULL GROUP BY student_id ORDER BY count(*) DESC, student_id LIMIT 1)
