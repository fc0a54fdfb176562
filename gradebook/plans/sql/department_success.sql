WITH sm AS (
  SELECT student_id, sum((4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT))) AS tenths, count((4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT))) AS scored FROM grades GROUP BY student_id
), means AS (
  SELECT student_id, CASE WHEN (10 * scored) > 0 THEN CAST(CAST((2 * CAST(tenths AS HUGEINT) * 1000000 + (10 * scored)) // (2 * CAST(10 * scored AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS mean FROM sm
), enr AS (
  SELECT student_id, count(*) AS enrollments FROM enrollments GROUP BY student_id
), ps AS (
  SELECT s.student_id, s.department_id, s.first_name || ' ' || s.last_name AS full_name, m.mean,
         e.enrollments, greatest(1, coalesce(e.enrollments, 0)) AS w
  FROM students s LEFT JOIN means m ON m.student_id = s.student_id
  LEFT JOIN enr e ON e.student_id = s.student_id
  WHERE s.department_id IS NOT NULL
), best AS (
  SELECT department_id, max(mean) AS best_mean FROM ps GROUP BY department_id
), pd AS (
  SELECT ps.department_id, count(*) AS students, count(*) FILTER (WHERE ps.enrollments > 0) AS enrolled,
         sum(CASE WHEN ps.mean IS NOT NULL THEN ps.mean * ps.w END) AS wsum,
         sum(CASE WHEN ps.mean IS NOT NULL THEN ps.w END) AS wcnt,
         max(CASE WHEN ps.mean = best.best_mean THEN ps.full_name END) AS best_student,
         max(best.best_mean) AS best_mean
  FROM ps JOIN best ON best.department_id = ps.department_id
  GROUP BY ps.department_id
)
SELECT d.department_name,
       CAST(coalesce(sum(pd.students), 0) AS BIGINT) AS student_count,
       CAST(coalesce(sum(pd.enrolled), 0) AS BIGINT) AS enrolled_count,
       CASE WHEN (sum(pd.wcnt) * 1000000) > 0 THEN CAST(CAST((2 * CAST(CAST(sum(pd.wsum) * 1000000 AS HUGEINT) AS HUGEINT) * 100 + (sum(pd.wcnt) * 1000000)) // (2 * CAST(sum(pd.wcnt) * 1000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS average,
       max(pd.best_student) AS best_student,
       CAST(max(pd.best_mean) AS DECIMAL(5,2)) AS best_average
FROM departments d LEFT JOIN pd ON pd.department_id = d.department_id
GROUP BY d.department_name
ORDER BY average DESC NULLS LAST, d.department_name
