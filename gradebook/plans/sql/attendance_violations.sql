WITH subs AS (SELECT DISTINCT seq, student_id, course_id, midterm, final FROM grade_submissions), over AS (
  SELECT student_id, course_id, sessions_attended, sessions_total FROM attendance
  WHERE sessions_total IS NOT NULL AND sessions_attended IS NOT NULL AND sessions_total > 0
    AND 1.0::DOUBLE - sessions_attended::DOUBLE / sessions_total::DOUBLE > 0.30::DOUBLE
)
SELECT s.seq, s.student_id, s.course_id, o.sessions_attended, o.sessions_total
FROM subs s JOIN over o ON o.student_id = s.student_id AND o.course_id = s.course_id
