WITH subs AS (SELECT DISTINCT seq, student_id, course_id, midterm, final FROM grade_submissions), e AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
SELECT seq, student_id, course_id FROM subs s
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.student_id = s.student_id AND e.course_id = s.course_id)
