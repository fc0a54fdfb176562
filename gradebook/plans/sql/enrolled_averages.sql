WITH j AS (
  SELECT s.student_id, s.first_name, s.last_name, (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS t
  FROM grades g JOIN students s ON s.student_id = g.student_id
  JOIN enrollments e ON e.student_id = g.student_id AND e.course_id = g.course_id
), n AS (
  SELECT student_id, first_name, last_name, sum(t) AS tenths, count(t) AS scored
  FROM j GROUP BY student_id, first_name, last_name
)
SELECT student_id, first_name, last_name, CASE WHEN (10 * scored) > 0 THEN CAST(CAST((2 * CAST(tenths AS HUGEINT) * 1000000 + (10 * scored)) // (2 * CAST(10 * scored AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS average FROM n
