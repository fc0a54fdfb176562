WITH pairs AS (
  SELECT student_id, course_id FROM enrollments UNION SELECT student_id, course_id FROM grades
  UNION SELECT student_id, course_id FROM attendance
), e AS (
  SELECT student_id, course_id, count(*) AS enrollment_count, min(enrolled_on) AS first_enrolled FROM enrollments GROUP BY 1, 2
), g AS (
  SELECT *, count(*) OVER (PARTITION BY student_id, course_id) AS grade_count FROM grades
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY grade_id DESC) = 1
), a AS (SELECT DISTINCT student_id, course_id, sessions_total, sessions_attended FROM attendance)
SELECT p.student_id, p.course_id, s.department_id, d.faculty_name, CAST(year(s.registered_on) AS INTEGER) AS cohort_year,
       c.department_id AS course_department_id, coalesce(e.enrollment_count, 0) AS enrollment_count, e.first_enrolled,
       coalesce(g.grade_count, 0) AS grade_count, g.grade_id, g.midterm, g.final, g.score, g.status, a.sessions_total, a.sessions_attended
FROM pairs p LEFT JOIN students s ON s.student_id = p.student_id LEFT JOIN departments d ON d.department_id = s.department_id
LEFT JOIN courses c ON c.course_id = p.course_id LEFT JOIN e ON e.student_id = p.student_id AND e.course_id = p.course_id
LEFT JOIN g ON g.student_id = p.student_id AND g.course_id = p.course_id
LEFT JOIN a ON a.student_id = p.student_id AND a.course_id = p.course_id
WHERE p.student_id IS NOT NULL AND p.course_id IS NOT NULL
