SELECT 'students' AS table_name, 'department_id' AS column_name, concat_ws('|', CAST(c.student_id AS VARCHAR)) AS row_key, c.department_id AS missing_id FROM students c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL
SELECT 'courses' AS table_name, 'department_id' AS column_name, concat_ws('|', CAST(c.course_id AS VARCHAR)) AS row_key, c.department_id AS missing_id FROM courses c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id' AS column_name, concat_ws('|', CAST(c.enrollment_id AS VARCHAR)) AS row_key, c.student_id AS missing_id FROM enrollments c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'enrollments' AS table_name, 'course_id' AS column_name, concat_ws('|', CAST(c.enrollment_id AS VARCHAR)) AS row_key, c.course_id AS missing_id FROM enrollments c WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'grades' AS table_name, 'student_id' AS column_name, concat_ws('|', CAST(c.grade_id AS VARCHAR)) AS row_key, c.student_id AS missing_id FROM grades c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'grades' AS table_name, 'course_id' AS column_name, concat_ws('|', CAST(c.grade_id AS VARCHAR)) AS row_key, c.course_id AS missing_id FROM grades c WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'attendance' AS table_name, 'student_id' AS column_name, concat_ws('|', CAST(c.student_id AS VARCHAR), CAST(c.course_id AS VARCHAR)) AS row_key, c.student_id AS missing_id FROM attendance c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'attendance' AS table_name, 'course_id' AS column_name, concat_ws('|', CAST(c.student_id AS VARCHAR), CAST(c.course_id AS VARCHAR)) AS row_key, c.course_id AS missing_id FROM attendance c WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'assignment_scores' AS table_name, 'student_id' AS column_name, concat_ws('|', CAST(c.student_id AS VARCHAR), CAST(c.assignment_id AS VARCHAR)) AS row_key, c.student_id AS missing_id FROM assignment_scores c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'quiz_scores' AS table_name, 'student_id' AS column_name, concat_ws('|', CAST(c.student_id AS VARCHAR), CAST(c.quiz_id AS VARCHAR)) AS row_key, c.student_id AS missing_id FROM quiz_scores c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)
