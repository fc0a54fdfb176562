WITH first AS (
  SELECT student_id, course_id, min(enrolled_on) AS grade_date FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id, course_id
), dated AS (
  SELECT g.*, f.grade_date FROM grades g LEFT JOIN first f ON f.student_id = g.student_id AND f.course_id = g.course_id
)
SELECT d.grade_id, d.student_id, d.course_id, d.midterm, d.final, d.score, d.status, d.grade_date,
       CAST(year(d.grade_date) AS INTEGER) AS grade_year, s.department_id
FROM dated d LEFT JOIN students s ON s.student_id = d.student_id
