SELECT seq, (SELECT coalesce(max(grade_id), 0) FROM grades) + row_number() OVER (ORDER BY seq) AS grade_id
FROM (SELECT DISTINCT seq FROM grade_submissions)
