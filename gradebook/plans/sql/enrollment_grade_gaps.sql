WITH e AS (SELECT student_id, course_id, count(*) AS n FROM enrollments GROUP BY student_id, course_id),
     g AS (SELECT student_id, course_id, count(*) AS n FROM grades GROUP BY student_id, course_id)
SELECT e.student_id, e.course_id, 'ungraded' AS kind, e.n AS row_count FROM e
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.student_id = e.student_id AND g.course_id = e.course_id)
UNION ALL
SELECT g.student_id, g.course_id, 'unenrolled' AS kind, g.n AS row_count FROM g
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.student_id = g.student_id AND e.course_id = g.course_id)
