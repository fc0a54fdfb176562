SELECT a.student_id, a.course_id, s.first_name, s.last_name, c.course_name, a.sessions_attended, a.sessions_total,
       (1.0::DOUBLE - a.sessions_attended::DOUBLE / a.sessions_total::DOUBLE) * 100 AS absence_pct

FROM attendance a JOIN students s ON s.student_id = a.student_id JOIN courses c ON c.course_id = a.course_id
WHERE a.sessions_total IS NOT NULL AND a.sessions_attended IS NOT NULL AND a.sessions_total > 0
  AND 1.0::DOUBLE - a.sessions_attended::DOUBLE / a.sessions_total::DOUBLE > 0.30::DOUBLE
