SELECT s.student_id, e.enrollment_id, g.grade_id, d.department_name, c.course_name,
       coalesce(CAST(g.midterm AS VARCHAR), '-') AS midterm_text,
       coalesce(CAST(g.final AS VARCHAR), '-') AS final_text,
       CASE WHEN g.midterm IS NULL OR g.final IS NULL THEN 'NOT GIRILMEDI'
            WHEN (4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) >= 500 THEN 'GECTI' ELSE 'KALDI' END AS status,
       CASE WHEN g.midterm IS NOT NULL AND g.final IS NOT NULL THEN CAST(CAST((4 * CAST(g.midterm AS BIGINT) + 6 * CAST(g.final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END AS score

  FROM students s
  JOIN departments d ON d.department_id = s.department_id
  JOIN enrollments e ON e.student_id = s.student_id
  JOIN courses c ON c.course_id = e.course_id
  LEFT JOIN grades g ON g.student_id = e.student_id AND g.course_id = e.course_id
