WITH starts AS (
  SELECT student_id, course_id, min(enrolled_on) AS day FROM enrollments
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_on IS NOT NULL GROUP BY 1, 2
), counted AS (
  SELECT g.student_id, g.course_id, s.day, 4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT) AS t
  FROM grades g JOIN starts s ON s.student_id = g.student_id AND s.course_id = g.course_id
  WHERE g.midterm IS NOT NULL AND g.final IS NOT NULL
), every AS (SELECT course_id, count(*) AS n, sum(t) AS t FROM counted GROUP BY 1), prepared AS (
  SELECT s.course_id AS earlier_course, c.course_id AS later_course, count(*) AS n, sum(c.t) AS t
  FROM counted c JOIN starts s ON s.student_id = c.student_id AND s.day < c.day GROUP BY 1, 2
)
SELECT p.earlier_course, p.later_course, p.n AS prepared_count,
       CAST(CAST((2 * CAST(p.t AS HUGEINT) * 1000000 + 10 * p.n) // (20 * p.n) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) AS prepared_mean,
       e.n - p.n AS other_count, CASE WHEN e.n > p.n THEN
       CAST(CAST((2 * CAST(e.t - p.t AS HUGEINT) * 1000000 + 10 * (e.n - p.n)) // (20 * (e.n - p.n)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS other_mean
FROM prepared p JOIN every e ON e.course_id = p.later_course
