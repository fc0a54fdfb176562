WITH hw AS (SELECT student_id, avg(mark) AS homework_mean, count(mark) AS homework_count FROM assignment_scores GROUP BY student_id),
qz AS (SELECT student_id, avg(mark) AS quiz_mean, count(mark) AS quiz_count FROM quiz_scores GROUP BY student_id),
means AS (
  SELECT coalesce(hw.student_id, qz.student_id) AS student_id, hw.homework_mean, coalesce(hw.homework_count, 0) AS homework_count,
         qz.quiz_mean, coalesce(qz.quiz_count, 0) AS quiz_count
  FROM hw FULL OUTER JOIN qz ON hw.student_id = qz.student_id
)
SELECT student_id, homework_mean, homework_count, quiz_mean, quiz_count FROM means
