WITH subs AS (SELECT DISTINCT seq, student_id, course_id, midterm, final FROM grade_submissions), e AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL), gp AS (SELECT DISTINCT student_id, course_id FROM grades WHERE student_id IS NOT NULL AND course_id IS NOT NULL), j AS (
  SELECT s.*,
         (s.midterm IS NULL OR s.midterm BETWEEN 0 AND 100) AND (s.final IS NULL OR s.final BETWEEN 0 AND 100) AS in_range,
         EXISTS (SELECT 1 FROM e WHERE e.student_id = s.student_id AND e.course_id = s.course_id) AS enrolled,
         EXISTS (SELECT 1 FROM gp WHERE gp.student_id = s.student_id AND gp.course_id = s.course_id) AS graded,
         CAST(CAST((4 * CAST(s.midterm AS BIGINT) + 6 * CAST(s.final AS BIGINT)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS score,
         CASE WHEN (s.final IS NOT NULL AND s.final < 40) OR ((4 * CAST(s.midterm AS BIGINT) + 6 * CAST(s.final AS BIGINT)) IS NOT NULL AND (4 * CAST(s.midterm AS BIGINT) + 6 * CAST(s.final AS BIGINT)) < 500) THEN 'Kaldi!' ELSE 'Gecti!' END AS status
  FROM subs s
), k AS (
  SELECT *, CAST(CASE WHEN NOT in_range THEN 50001 WHEN NOT enrolled THEN 50002
                 WHEN graded OR seq <> min(CASE WHEN in_range AND enrolled THEN seq END) OVER (PARTITION BY student_id, course_id) THEN 50003
            END AS INTEGER) AS error_code
  FROM j
), a AS (SELECT *, error_code IS NULL AS accepted FROM k),
n AS (SELECT seq, (SELECT coalesce(max(grade_id), 0) FROM grades) + row_number() OVER (ORDER BY seq) AS grade_id FROM a WHERE accepted)
SELECT a.seq, a.student_id, a.course_id, a.midterm, a.final, a.accepted, a.error_code, n.grade_id,
       CASE WHEN a.accepted THEN a.score END AS score, CASE WHEN a.accepted THEN a.status END AS status
FROM a LEFT JOIN n ON n.seq = a.seq
