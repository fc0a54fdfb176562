WITH s AS (SELECT *, year(registered_on) AS cohort_year FROM students WHERE registered_on IS NOT NULL), active AS (
  SELECT s.department_id, s.cohort_year, year(e.enrolled_on) AS activity_year, count(DISTINCT s.student_id) AS active_students
  FROM s JOIN enrollments e ON e.student_id = s.student_id WHERE e.enrolled_on IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.department_id, a.cohort_year, a.activity_year, count(*) AS cohort_size, any_value(a.active_students) AS active_students,
       count(*) FILTER (WHERE year(s.graduated_on) <= a.activity_year) AS graduated_students
FROM active a JOIN s ON s.department_id IS NOT DISTINCT FROM a.department_id AND s.cohort_year = a.cohort_year
GROUP BY 1, 2, 3
