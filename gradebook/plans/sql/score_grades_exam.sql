SELECT grade_id, CAST(CAST((4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS score,
       CASE WHEN (final IS NOT NULL AND final < 40) OR ((4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT)) IS NOT NULL AND (4 * CAST(midterm AS BIGINT) + 6 * CAST(final AS BIGINT)) < 500) THEN 'Kaldi!' ELSE 'Gecti!' END AS status
FROM grades
