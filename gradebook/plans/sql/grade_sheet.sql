SELECT g.grade_id, s.first_name, s.last_name, c.course_name, g.midterm, g.final, CAST(CAST((4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS score
FROM grades g JOIN students s ON s.student_id = g.student_id JOIN courses c ON c.course_id = g.course_id
