WITH changes AS (
  SELECT DISTINCT change_seq, grade_id, midterm, final, changed_by, changed_at FROM grade_changes
  WHERE (midterm IS NULL OR midterm BETWEEN 0 AND 100) AND (final IS NULL OR final BETWEEN 0 AND 100)
    AND grade_id IN (SELECT grade_id FROM grades)
), v AS (
  SELECT grade_id, 0 AS version, midterm, final, NULL AS change_seq, NULL AS changed_by, NULL AS valid_from FROM grades
  UNION ALL
  SELECT grade_id, CAST(row_number() OVER w AS INTEGER), midterm, final, change_seq, changed_by, max(changed_at) OVER w
  FROM changes WINDOW w AS (PARTITION BY grade_id ORDER BY change_seq)
)
SELECT *, lead(valid_from) OVER (PARTITION BY grade_id ORDER BY version) AS valid_to FROM v
