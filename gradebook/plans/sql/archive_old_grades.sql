WITH first AS (
  SELECT student_id, course_id, min(enrolled_on) AS grade_date FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id, course_id
), dated AS (
  SELECT g.*, f.grade_date FROM grades g LEFT JOIN first f ON f.student_id = g.student_id AND f.course_id = g.course_id
)
SELECT grade_id, grade_date,
       CASE WHEN grade_date < CAST(DATE '2026-09-01' - INTERVAL 5 YEAR AS DATE) THEN 'archive' ELSE 'live' END AS location
FROM dated
