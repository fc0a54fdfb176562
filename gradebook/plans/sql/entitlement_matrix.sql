WITH gr AS (
SELECT a.user_id, g.grade_id, 'student' AS via FROM accounts a JOIN grades g ON g.student_id = a.student_id
  WHERE list_contains(a.roles, 'student') 
UNION ALL
SELECT a.user_id, g.grade_id, 'teacher' FROM accounts a JOIN teacher_courses tc ON tc.teacher_id = a.teacher_id
  JOIN grades g ON g.course_id = tc.course_id WHERE list_contains(a.roles, 'teacher') 
UNION ALL
SELECT a.user_id, g.grade_id, 'head' FROM accounts a JOIN students s ON s.department_id = a.head_department_id
  JOIN grades g ON g.student_id = s.student_id WHERE list_contains(a.roles, 'department_head') 
)
SELECT user_id, grade_id, bool_or(via = 'student') AS via_student, bool_or(via = 'teacher') AS via_teacher,
       bool_or(via = 'head') AS via_head
FROM gr GROUP BY user_id, grade_id
