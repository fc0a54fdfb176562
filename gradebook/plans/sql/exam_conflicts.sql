WITH taken AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY 1, 2
