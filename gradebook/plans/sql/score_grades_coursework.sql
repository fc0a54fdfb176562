WITH hw AS (SELECT student_id, avg(mark) AS homework_mean, count(mark) AS homework_count FROM assignment_scores GROUP BY student_id),
qz AS (SELECT student_id, avg(mark) AS quiz_mean, count(mark) AS quiz_count FROM quiz_scores GROUP BY student_id),
means AS (
  SELECT coalesce(hw.student_id, qz.student_id) AS student_id, hw.homework_mean, coalesce(hw.homework_count, 0) AS homework_count,
         qz.quiz_mean, coalesce(qz.quiz_count, 0) AS quiz_count
  FROM hw FULL OUTER JOIN qz ON hw.student_id = qz.student_id
)
SELECT g.grade_id, (CAST(CAST(3 * CAST(g.midterm AS BIGINT) + 5 * CAST(g.final AS BIGINT) AS DECIMAL(18,0)) * 0.1 AS DOUBLE) + coalesce(m.homework_mean, 0.0) + (coalesce(m.quiz_mean, 0.0) / 2) * 0.2::DOUBLE) AS score, CASE WHEN 3 * CAST(g.midterm AS BIGINT) + 5 * CAST(g.final AS BIGINT) + 100 >= 500 THEN 'Gecti' ELSE 'Kaldi' END AS status
FROM grades g LEFT JOIN means m ON m.student_id = g.student_id
