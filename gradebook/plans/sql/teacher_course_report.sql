WITH pc AS (
  SELECT course_id, count(*) AS rows_, sum(CAST(CAST(score AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) AS units, count(score) AS scored,
         count(*) FILTER (WHERE status = 'Kaldi') AS failed
  FROM grades GROUP BY course_id
)
SELECT tc.teacher_id, tc.course_id, c.course_name, coalesce(pc.rows_, 0) AS graded_count,
       CASE WHEN (pc.scored * 1000000) > 0 THEN CAST(CAST((2 * CAST(pc.units AS HUGEINT) * 100 + (pc.scored * 1000000)) // (2 * CAST(pc.scored * 1000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average, coalesce(pc.failed, 0) AS failed_count
FROM teacher_courses tc JOIN courses c ON c.course_id = tc.course_id LEFT JOIN pc ON pc.course_id = tc.course_id
