SELECT grade_id, CAST(CAST((4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS score, CASE WHEN (4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT)) >= 500 THEN 'Gecti' ELSE 'Kaldi' END AS status FROM grades
