SELECT 'departments' AS table_name, 'department_id' AS key_columns, concat_ws('|', coalesce(CAST(department_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM departments GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'department_name' AS key_columns, concat_ws('|', coalesce(CAST(department_name AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM departments GROUP BY department_name HAVING count(*) > 1
UNION ALL
SELECT 'students' AS table_name, 'student_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM students GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'courses' AS table_name, 'course_id' AS key_columns, concat_ws('|', coalesce(CAST(course_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM courses GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'enrollments' AS table_name, 'enrollment_id' AS key_columns, concat_ws('|', coalesce(CAST(enrollment_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM enrollments GROUP BY enrollment_id HAVING count(*) > 1
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id,course_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL'), coalesce(CAST(course_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM enrollments GROUP BY student_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'grades' AS table_name, 'grade_id' AS key_columns, concat_ws('|', coalesce(CAST(grade_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM grades GROUP BY grade_id HAVING count(*) > 1
UNION ALL
SELECT 'grades' AS table_name, 'student_id,course_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL'), coalesce(CAST(course_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM grades GROUP BY student_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'attendance' AS table_name, 'student_id,course_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL'), coalesce(CAST(course_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM attendance GROUP BY student_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'assignment_scores' AS table_name, 'student_id,assignment_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL'), coalesce(CAST(assignment_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM assignment_scores GROUP BY student_id, assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'quiz_scores' AS table_name, 'student_id,quiz_id' AS key_columns, concat_ws('|', coalesce(CAST(student_id AS VARCHAR), 'NULL'), coalesce(CAST(quiz_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM quiz_scores GROUP BY student_id, quiz_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'user_id' AS key_columns, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM accounts GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'user_name' AS key_columns, concat_ws('|', coalesce(CAST(user_name AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM accounts GROUP BY user_name HAVING count(*) > 1
UNION ALL
SELECT 'teacher_courses' AS table_name, 'teacher_id,course_id' AS key_columns, concat_ws('|', coalesce(CAST(teacher_id AS VARCHAR), 'NULL'), coalesce(CAST(course_id AS VARCHAR), 'NULL')) AS key_value, count(*) AS row_count FROM teacher_courses GROUP BY teacher_id, course_id HAVING count(*) > 1
