WITH first AS (
  SELECT student_id, course_id, min(enrolled_on) AS grade_date FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id, course_id
), j AS (
  SELECT s.department_id, CAST(year(f.grade_date) AS INTEGER) AS grade_year, (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS t
  FROM grades g LEFT JOIN first f ON f.student_id = g.student_id AND f.course_id = g.course_id
  LEFT JOIN students s ON s.student_id = g.student_id
), n AS (
  SELECT department_id, grade_year, count(*) AS graded_count, sum(t) AS tenths, count(t) AS scored,
         count(*) FILTER (WHERE t >= 500) AS pass_count
  FROM j GROUP BY department_id, grade_year
)
SELECT department_id, grade_year, graded_count, CASE WHEN (10 * scored) > 0 THEN CAST(CAST((2 * CAST(tenths AS HUGEINT) * 1000000 + (10 * scored)) // (2 * CAST(10 * scored AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS average, pass_count FROM n
