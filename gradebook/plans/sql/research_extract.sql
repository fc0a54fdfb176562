WITH r3 AS (
  SELECT g.grade_id, g.student_id, s.department_id AS d, CAST(year(s.registered_on) AS INTEGER) AS y, g.course_id AS c, g.midterm, g.final
  FROM grades g JOIN students s ON s.student_id = g.student_id
), m3 AS (SELECT r3.*, n >= 10 AS big FROM r3 JOIN (SELECT d, y, c, count(DISTINCT student_id) AS n FROM r3 GROUP BY d, y, c) k
          ON k.d IS NOT DISTINCT FROM r3.d AND k.y IS NOT DISTINCT FROM r3.y AND k.c IS NOT DISTINCT FROM r3.c),
r2 AS (SELECT * EXCLUDE (big) FROM m3 WHERE NOT big),
m2 AS (SELECT r2.*, n >= 10 AS big FROM r2 JOIN (SELECT d, y, count(DISTINCT student_id) AS n FROM r2 GROUP BY d, y) k
       ON k.d IS NOT DISTINCT FROM r2.d AND k.y IS NOT DISTINCT FROM r2.y),
r1 AS (SELECT * EXCLUDE (big) FROM m2 WHERE NOT big),
m1 AS (SELECT r1.*, n >= 10 AS big FROM r1 JOIN (SELECT d, count(DISTINCT student_id) AS n FROM r1 GROUP BY d) k
       ON k.d IS NOT DISTINCT FROM r1.d),
r0 AS (SELECT * EXCLUDE (big) FROM m1 WHERE NOT big)
SELECT 3 AS detail, d AS department_id, y AS cohort_year, c AS course_id, midterm, final FROM m3 WHERE big
UNION ALL SELECT 2, d, y, NULL, midterm, final FROM m2 WHERE big
UNION ALL SELECT 1, d, NULL, NULL, midterm, final FROM m1 WHERE big
UNION ALL SELECT 0, NULL, NULL, NULL, midterm, final FROM r0 WHERE (SELECT count(DISTINCT student_id) FROM r0) >= 10
