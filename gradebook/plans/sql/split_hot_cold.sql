WITH first AS (
  SELECT student_id, course_id, min(enrolled_on) AS grade_date FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id, course_id
), dated AS (
  SELECT g.*, f.grade_date FROM grades g LEFT JOIN first f ON f.student_id = g.student_id AND f.course_id = g.course_id
)
SELECT d.grade_id, d.grade_date,
       CASE WHEN d.grade_date < CAST(DATE '2026-09-01' - INTERVAL 2 YEAR AS DATE)
              OR (s.graduated_on IS NOT NULL AND s.graduated_on <= DATE '2026-09-01') THEN 'cold' ELSE 'hot' END AS tier
FROM dated d LEFT JOIN students s ON s.student_id = d.student_id
