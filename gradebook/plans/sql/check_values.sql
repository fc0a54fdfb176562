SELECT DISTINCT 'departments' AS table_name, concat_ws('|', CAST(department_id AS VARCHAR)) AS row_key, 'department_name' AS column_name, 'length' AS rule, department_name AS value FROM departments x WHERE department_name IS NOT NULL AND length(department_name) > 50
UNION ALL
SELECT DISTINCT 'departments' AS table_name, concat_ws('|', CAST(department_id AS VARCHAR)) AS row_key, 'faculty_name' AS column_name, 'length' AS rule, faculty_name AS value FROM departments x WHERE faculty_name IS NOT NULL AND length(faculty_name) > 50
UNION ALL
SELECT DISTINCT 'students' AS table_name, concat_ws('|', CAST(student_id AS VARCHAR)) AS row_key, 'first_name' AS column_name, 'length' AS rule, first_name AS value FROM students x WHERE first_name IS NOT NULL AND length(first_name) > 20
UNION ALL
SELECT DISTINCT 'students' AS table_name, concat_ws('|', CAST(student_id AS VARCHAR)) AS row_key, 'last_name' AS column_name, 'length' AS rule, last_name AS value FROM students x WHERE last_name IS NOT NULL AND length(last_name) > 20
UNION ALL
SELECT DISTINCT 'courses' AS table_name, concat_ws('|', CAST(course_id AS VARCHAR)) AS row_key, 'course_name' AS column_name, 'length' AS rule, course_name AS value FROM courses x WHERE course_name IS NOT NULL AND length(course_name) > 50
UNION ALL
SELECT DISTINCT 'grades' AS table_name, concat_ws('|', CAST(grade_id AS VARCHAR)) AS row_key, 'midterm' AS column_name, 'range' AS rule, CAST(midterm AS VARCHAR) AS value FROM grades x WHERE midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grades' AS table_name, concat_ws('|', CAST(grade_id AS VARCHAR)) AS row_key, 'final' AS column_name, 'range' AS rule, CAST(final AS VARCHAR) AS value FROM grades x WHERE final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grades' AS table_name, concat_ws('|', CAST(grade_id AS VARCHAR)) AS row_key, 'status' AS column_name, 'length' AS rule, status AS value FROM grades x WHERE status IS NOT NULL AND length(status) > 10
UNION ALL
SELECT DISTINCT 'assignment_scores' AS table_name, concat_ws('|', CAST(student_id AS VARCHAR), CAST(assignment_id AS VARCHAR)) AS row_key, 'mark' AS column_name, 'range' AS rule, CAST(mark AS VARCHAR) AS value FROM assignment_scores x WHERE mark IS NOT NULL AND NOT (mark BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'quiz_scores' AS table_name, concat_ws('|', CAST(student_id AS VARCHAR), CAST(quiz_id AS VARCHAR)) AS row_key, 'mark' AS column_name, 'range' AS rule, CAST(mark AS VARCHAR) AS value FROM quiz_scores x WHERE mark IS NOT NULL AND NOT (mark BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grade_submissions' AS table_name, concat_ws('|', CAST(seq AS VARCHAR)) AS row_key, 'midterm' AS column_name, 'range' AS rule, CAST(midterm AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM grade_submissions) x WHERE midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grade_submissions' AS table_name, concat_ws('|', CAST(seq AS VARCHAR)) AS row_key, 'final' AS column_name, 'range' AS rule, CAST(final AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM grade_submissions) x WHERE final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grade_changes' AS table_name, concat_ws('|', CAST(change_seq AS VARCHAR)) AS row_key, 'midterm' AS column_name, 'range' AS rule, CAST(midterm AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM grade_changes) x WHERE midterm IS NOT NULL AND NOT (midterm BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grade_changes' AS table_name, concat_ws('|', CAST(change_seq AS VARCHAR)) AS row_key, 'final' AS column_name, 'range' AS rule, CAST(final AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM grade_changes) x WHERE final IS NOT NULL AND NOT (final BETWEEN 0 AND 100)
UNION ALL
SELECT DISTINCT 'grade_changes' AS table_name, concat_ws('|', CAST(change_seq AS VARCHAR)) AS row_key, 'changed_by' AS column_name, 'length' AS rule, changed_by AS value FROM (SELECT DISTINCT * FROM grade_changes) x WHERE changed_by IS NOT NULL AND length(changed_by) > 100
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, concat_ws('|', CAST(user_id AS VARCHAR)) AS row_key, 'user_name' AS column_name, 'length' AS rule, user_name AS value FROM accounts x WHERE user_name IS NOT NULL AND length(user_name) > 50
