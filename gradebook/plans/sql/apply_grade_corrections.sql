WITH valid AS (
  SELECT DISTINCT change_seq, grade_id, midterm, final, changed_by, changed_at FROM grade_changes
  WHERE (midterm IS NULL OR midterm BETWEEN 0 AND 100) AND (final IS NULL OR final BETWEEN 0 AND 100)
    AND grade_id IN (SELECT grade_id FROM grades)
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grade_id ORDER BY change_seq DESC) AS rn FROM valid) WHERE rn = 1
)
SELECT g.grade_id, g.student_id, g.course_id,
       CASE WHEN w.grade_id IS NOT NULL THEN w.midterm ELSE g.midterm END AS midterm,
       CASE WHEN w.grade_id IS NOT NULL THEN w.final ELSE g.final END AS final,
       g.score, g.status, w.grade_id IS NOT NULL AS changed
FROM grades g LEFT JOIN w ON w.grade_id = g.grade_id
