SELECT * FROM grades WHERE grade_id IN (SELECT grade_id FROM (
SELECT a.user_id, g.grade_id, 'student' AS via FROM accounts a JOIN grades g ON g.student_id = a.student_id
  WHERE list_contains(a.roles, 'student') AND a.user_name = (SELECT user_name FROM accounts WHERE list_contains(roles, 'department_head') ORDER BY user_id LIMIT 1)
UNION ALL
SELECT a.user_id, g.grade_id, 'teacher' FROM accounts a JOIN teacher_courses tc ON tc.teacher_id = a.teacher_id
  JOIN grades g ON g.course_id = tc.course_id WHERE list_contains(a.roles, 'teacher') AND a.user_name = (SELECT user_name FROM accounts WHERE list_contains(roles, 'department_head') ORDER BY user_id LIMIT 1)
UNION ALL
SELECT a.user_id, g.grade_id, 'head' FROM accounts a JOIN students s ON s.department_id = a.head_department_id
  JOIN grades g ON g.student_id = s.student_id WHERE list_contains(a.roles, 'department_head') AND a.user_name = (SELECT user_name FROM accounts WHERE list_contains(roles, 'department_head') ORDER BY user_id LIMIT 1)
))
