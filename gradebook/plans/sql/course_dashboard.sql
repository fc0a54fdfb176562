WITH n AS (
  SELECT c.course_name, count(g.student_id) AS graded, sum(CAST(CAST(g.score AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) AS units,
         count(g.score) AS scored, count(*) FILTER (WHERE g.status = 'Kaldi') AS failed
  FROM courses c LEFT JOIN grades g ON g.course_id = c.course_id GROUP BY c.course_name
)
SELECT course_name, CAST(graded AS BIGINT) AS graded_count, CASE WHEN (scored * 1000000) > 0 THEN CAST(CAST((2 * CAST(units AS HUGEINT) * 100 + (scored * 1000000)) // (2 * CAST(scored * 1000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average,
       CAST(failed AS BIGINT) AS failed_count
FROM n
