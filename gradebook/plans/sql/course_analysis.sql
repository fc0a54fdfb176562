WITH j AS (
  SELECT c.course_name, e.student_id, (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS t
  FROM courses c
  LEFT JOIN enrollments e ON e.course_id = c.course_id
  LEFT JOIN grades g ON g.student_id = e.student_id AND g.course_id = e.course_id
), n AS (
  SELECT course_name, count(DISTINCT student_id) AS enrolled, sum(t) AS tenths, count(t) AS scored,
         count(*) FILTER (WHERE t >= 500) AS passed
  FROM j GROUP BY course_name
)
SELECT course_name, CAST(enrolled AS BIGINT) AS enrolled_count,
       CASE WHEN (10 * scored) > 0 THEN CAST(CAST((2 * CAST(tenths AS HUGEINT) * 100 + (10 * scored)) // (2 * CAST(10 * scored AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average,
       CASE WHEN (enrolled) > 0 THEN CAST(CAST((2 * CAST(100 * passed AS HUGEINT) * 100 + (enrolled)) // (2 * CAST(enrolled AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS pass_rate
FROM n
