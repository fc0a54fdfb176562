WITH j AS (
  SELECT s.student_id, s.first_name, s.last_name, d.department_name, (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS t
  FROM students s JOIN departments d ON d.department_id = s.department_id
  JOIN grades g ON g.student_id = s.student_id
  WHERE s.department_id = 1
), n AS (
  SELECT student_id, first_name, last_name, department_name, sum(t) AS tenths, count(t) AS scored
  FROM j GROUP BY student_id, first_name, last_name, department_name
)
SELECT student_id, first_name, last_name, department_name, CASE WHEN (10 * scored) > 0 THEN CAST(CAST((2 * CAST(tenths AS HUGEINT) * 1000000 + (10 * scored)) // (2 * CAST(10 * scored AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS average,
       CASE WHEN tenths >= 500 * scored THEN 'Gecti' ELSE 'Kaldi' END AS status
FROM n WHERE scored > 0 AND tenths >= 600 * scored
ORDER BY student_id
