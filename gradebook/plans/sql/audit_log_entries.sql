WITH valid AS (
  SELECT DISTINCT change_seq, grade_id, midterm, final, changed_by, changed_at FROM grade_changes
  WHERE (midterm IS NULL OR midterm BETWEEN 0 AND 100) AND (final IS NULL OR final BETWEEN 0 AND 100)
    AND grade_id IN (SELECT grade_id FROM grades)
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grade_id ORDER BY change_seq DESC) AS rn FROM valid) WHERE rn = 1
)
SELECT w.grade_id, 'Notlar' AS table_name, 'UPDATE' AS operation,
       'Vize: ' || CAST(g.midterm AS VARCHAR) || '- Final: ' || CAST(g.final AS VARCHAR) || '- Ortalama: ' || printf('%.6g', g.score) AS old_value,
       'Vize: ' || CAST(w.midterm AS VARCHAR) || '- Final: ' || CAST(w.final AS VARCHAR) || '- Ortalama: ' || printf('%.6g', g.score) AS new_value,
       w.changed_by, CAST(w.changed_at AS DATE) AS changed_on
FROM w JOIN grades g ON g.grade_id = w.grade_id
