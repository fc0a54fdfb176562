SELECT g.grade_id, g.student_id, g.course_id, CAST(CAST((4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS score,
       (1.0::DOUBLE - a.sessions_attended::DOUBLE / a.sessions_total::DOUBLE) * 100 AS absence_pct
FROM grades g JOIN attendance a ON a.student_id = g.student_id AND a.course_id = g.course_id
WHERE (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) IS NOT NULL AND (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) < 500
  AND a.sessions_total IS NOT NULL AND a.sessions_attended IS NOT NULL AND a.sessions_total > 0
  AND 1.0::DOUBLE - a.sessions_attended::DOUBLE / a.sessions_total::DOUBLE > 0.30::DOUBLE
