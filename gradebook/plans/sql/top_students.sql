WITH n AS (
  SELECT s.first_name, s.last_name, sum(CAST(CAST(g.score AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) AS units, count(g.score) AS scored
  FROM grades g JOIN students s ON s.student_id = g.student_id
  GROUP BY s.first_name, s.last_name
)
SELECT first_name, last_name, CASE WHEN (scored * 1000000) > 0 THEN CAST(CAST((2 * CAST(units AS HUGEINT) * 100 + (scored * 1000000)) // (2 * CAST(scored * 1000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average FROM n
ORDER BY average DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST
LIMIT 10
