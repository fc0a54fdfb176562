WITH c AS (
SELECT 'departments' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce((department_name IS NOT NULL AND length(department_name) > 50) OR (faculty_name IS NOT NULL AND length(faculty_name) > 50), FALSE) AS f_length, count(*) OVER (PARTITION BY department_id) > 1 AS f_dup,
             coalesce(FALSE, FALSE) AS f_orphan FROM departments x) f
UNION ALL
SELECT 'students' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce((first_name IS NOT NULL AND length(first_name) > 20) OR (last_name IS NOT NULL AND length(last_name) > 20), FALSE) AS f_length, count(*) OVER (PARTITION BY student_id) > 1 AS f_dup,
             coalesce((x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = x.department_id)), FALSE) AS f_orphan FROM students x) f
UNION ALL
SELECT 'courses' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce((course_name IS NOT NULL AND length(course_name) > 50), FALSE) AS f_length, count(*) OVER (PARTITION BY course_id) > 1 AS f_dup,
             coalesce((x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = x.department_id)), FALSE) AS f_orphan FROM courses x) f
UNION ALL
SELECT 'enrollments' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, count(*) OVER (PARTITION BY enrollment_id) > 1 AS f_dup,
             coalesce((x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = x.student_id)) OR (x.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = x.course_id)), FALSE) AS f_orphan FROM enrollments x) f
UNION ALL
SELECT 'grades' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce((midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)) OR (final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)), FALSE) AS f_range, coalesce((status IS NOT NULL AND length(status) > 10), FALSE) AS f_length, count(*) OVER (PARTITION BY grade_id) > 1 AS f_dup,
             coalesce((x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = x.student_id)) OR (x.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = x.course_id)), FALSE) AS f_orphan FROM grades x) f
UNION ALL
SELECT 'attendance' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, count(*) OVER (PARTITION BY student_id, course_id) > 1 AS f_dup,
             coalesce((x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = x.student_id)) OR (x.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = x.course_id)), FALSE) AS f_orphan FROM attendance x) f
UNION ALL
SELECT 'assignment_scores' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce((mark IS NOT NULL AND NOT (mark BETWEEN 0 AND 100)), FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, count(*) OVER (PARTITION BY student_id, assignment_id) > 1 AS f_dup,
             coalesce((x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = x.student_id)), FALSE) AS f_orphan FROM assignment_scores x) f
UNION ALL
SELECT 'quiz_scores' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce((mark IS NOT NULL AND NOT (mark BETWEEN 0 AND 100)), FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, count(*) OVER (PARTITION BY student_id, quiz_id) > 1 AS f_dup,
             coalesce((x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = x.student_id)), FALSE) AS f_orphan FROM quiz_scores x) f
UNION ALL
SELECT 'grade_submissions' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce((midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)) OR (final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)), FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, FALSE AS f_dup,
             coalesce(FALSE, FALSE) AS f_orphan FROM (SELECT DISTINCT * FROM grade_submissions) x) f
UNION ALL
SELECT 'grade_changes' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce((midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)) OR (final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)), FALSE) AS f_range, coalesce((changed_by IS NOT NULL AND length(changed_by) > 100), FALSE) AS f_length, FALSE AS f_dup,
             coalesce(FALSE, FALSE) AS f_orphan FROM (SELECT DISTINCT * FROM grade_changes) x) f
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce((user_name IS NOT NULL AND length(user_name) > 50), FALSE) AS f_length, count(*) OVER (PARTITION BY user_id) > 1 AS f_dup,
             coalesce(FALSE, FALSE) AS f_orphan FROM accounts x) f
UNION ALL
SELECT 'teacher_courses' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE f_range) AS f_range, count(*) FILTER (WHERE f_length) AS f_length,
       count(*) FILTER (WHERE f_dup) AS f_dup, count(*) FILTER (WHERE f_orphan) AS f_orphan
FROM (SELECT coalesce(FALSE, FALSE) AS f_range, coalesce(FALSE, FALSE) AS f_length, count(*) OVER (PARTITION BY teacher_id, course_id) > 1 AS f_dup,
             coalesce(FALSE, FALSE) AS f_orphan FROM teacher_courses x) f
)
SELECT table_name, rule, checked_rows, failed_rows FROM (
  SELECT table_name, 'range' AS rule, checked_rows, f_range AS failed_rows FROM c
  UNION ALL SELECT table_name, 'length', checked_rows, f_length FROM c
  UNION ALL SELECT table_name, 'duplicate_key', checked_rows, f_dup FROM c
  UNION ALL SELECT table_name, 'orphan', checked_rows, f_orphan FROM c
) WHERE failed_rows > 0
