WITH hw AS (SELECT student_id, avg(mark) AS h FROM assignment_scores GROUP BY student_id),
qz AS (SELECT student_id, avg(mark) AS q FROM quiz_scores GROUP BY student_id), g AS (
  SELECT grades.*, 4 * midterm::BIGINT + 6 * final::BIGINT AS t, 3 * midterm::BIGINT + 5 * final::BIGINT AS c,
         c / 10 + coalesce(h, 0) + coalesce(q, 0) / 2 * 0.2::DOUBLE AS coursework
  FROM grades LEFT JOIN hw USING (student_id) LEFT JOIN qz USING (student_id)
), p AS (
  SELECT *, (score IS NULL AND t IS NULL) OR coalesce(abs(score - t / 10) <= 0.000001, false) AS weighted,
         (score IS NULL AND c IS NULL) OR coalesce(abs(score - coursework) <= 0.000001, false) AS course_based,
         CASE WHEN t >= 500 THEN 'Gecti' ELSE 'Kaldi' END AS basic,
         CASE WHEN final < 40 OR t < 500 THEN 'Kaldi!' ELSE 'Gecti!' END AS exam,
         CASE WHEN c + 100 >= 500 THEN 'Gecti' ELSE 'Kaldi' END AS course_status
  FROM g
)
SELECT grade_id, midterm, final, score, status, CAST(CAST(t AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS weighted_score
FROM p
WHERE status IS NULL OR NOT ((weighted AND status IN (basic, exam)) OR (course_based AND status = course_status))
