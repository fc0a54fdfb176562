WITH changes AS (
  SELECT DISTINCT change_seq, grade_id, midterm, final, changed_at FROM grade_changes
  WHERE (midterm IS NULL OR midterm BETWEEN 0 AND 100) AND (final IS NULL OR final BETWEEN 0 AND 100)
    AND grade_id IN (SELECT grade_id FROM grades)
), v AS (
  SELECT grade_id, 0 AS version, midterm, final, NULL AS valid_from FROM grades
  UNION ALL
  SELECT grade_id, CAST(row_number() OVER w AS INTEGER), midterm, final, max(changed_at) OVER w
  FROM changes WINDOW w AS (PARTITION BY grade_id ORDER BY change_seq)
), asked AS (
  SELECT DISTINCT s.seq, g.grade_id, s.entered_by, s.midterm, s.final, s.submitted_at
  FROM grade_submissions s JOIN grades g ON g.student_id = s.student_id AND g.course_id = s.course_id
)
SELECT a.seq, a.grade_id, a.entered_by, v.version, v.midterm AS held_midterm, v.final AS held_final,
       a.midterm IS NOT DISTINCT FROM v.midterm AND a.final IS NOT DISTINCT FROM v.final AS same_marks
FROM asked a JOIN v ON v.grade_id = a.grade_id AND (v.valid_from IS NULL OR v.valid_from <= a.submitted_at)
QUALIFY row_number() OVER (PARTITION BY a.seq, a.grade_id ORDER BY v.version DESC) = 1
