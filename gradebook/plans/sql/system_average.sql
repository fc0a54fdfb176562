SELECT CASE WHEN (count(score) * 1000000) > 0 THEN CAST(CAST((2 * CAST(sum(CAST(CAST(score AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) AS HUGEINT) * 1000000 + (count(score) * 1000000)) // (2 * CAST(count(score) * 1000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(9,6)) END AS average FROM grades
