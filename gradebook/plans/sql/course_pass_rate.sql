WITH n AS (
  SELECT c.course_name, count(*) AS rows_, count(*) FILTER (WHERE g.status = 'Gecti') AS passed
  FROM grades g JOIN courses c ON c.course_id = g.course_id GROUP BY c.course_name
)
SELECT course_name, CASE WHEN (rows_) > 0 THEN CAST(CAST((2 * CAST(100 * passed AS HUGEINT) * 1000000 + (rows_)) // (2 * CAST(rows_ AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS pass_rate FROM n
