WITH subs AS (SELECT DISTINCT seq, student_id, course_id, midterm, final FROM grade_submissions), over AS (
  SELECT student_id, course_id, sessions_attended, sessions_total FROM attendance
  WHERE sessions_total IS NOT NULL AND sessions_attended IS NOT NULL AND sessions_total > 0
    AND 1.0::DOUBLE - sessions_attended::DOUBLE / sessions_total::DOUBLE > 0.30::DOUBLE
), hw AS (SELECT student_id, avg(mark) AS homework_mean, count(mark) AS homework_count FROM assignment_scores GROUP BY student_id),
qz AS (SELECT student_id, avg(mark) AS quiz_mean, count(mark) AS quiz_count FROM quiz_scores GROUP BY student_id),
means AS (
  SELECT coalesce(hw.student_id, qz.student_id) AS student_id, hw.homework_mean, coalesce(hw.homework_count, 0) AS homework_count,
         qz.quiz_mean, coalesce(qz.quiz_count, 0) AS quiz_count
  FROM hw FULL OUTER JOIN qz ON hw.student_id = qz.student_id
), j AS (
  SELECT s.*, m.homework_mean, m.quiz_mean,
         (s.midterm IS NULL OR s.midterm BETWEEN 0 AND 100) AND (s.final IS NULL OR s.final BETWEEN 0 AND 100) AS in_range,
         EXISTS (SELECT 1 FROM over o WHERE o.student_id = s.student_id AND o.course_id = s.course_id) AS over_limit,
         (s.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students x WHERE x.student_id = s.student_id))
           OR (s.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = s.course_id)) AS unknown,
         (CAST(CAST(3 * CAST(s.midterm AS BIGINT) + 5 * CAST(s.final AS BIGINT) AS DECIMAL(18,0)) * 0.1 AS DOUBLE) + coalesce(m.homework_mean, 0.0) + (coalesce(m.quiz_mean, 0.0) / 2) * 0.2::DOUBLE) AS score,
         CASE WHEN 3 * CAST(s.midterm AS BIGINT) + 5 * CAST(s.final AS BIGINT) + 100 >= 500 THEN 'Gecti' ELSE 'Kaldi' END AS status
  FROM subs s LEFT JOIN means m ON m.student_id = s.student_id
), k AS (
  SELECT *, CAST(CASE WHEN NOT in_range THEN 50001 WHEN over_limit THEN 50000 WHEN unknown THEN 547 END AS INTEGER) AS error_code FROM j
), a AS (SELECT *, error_code IS NULL AS accepted FROM k),
n AS (SELECT seq, (SELECT coalesce(max(grade_id), 0) FROM grades) + row_number() OVER (ORDER BY seq) AS grade_id FROM a WHERE accepted)
SELECT a.seq, a.student_id, a.course_id, a.midterm, a.final, a.accepted, a.error_code, n.grade_id,
       CASE WHEN a.accepted THEN a.score END AS score, CASE WHEN a.accepted THEN a.status END AS status
FROM a LEFT JOIN n ON n.seq = a.seq
