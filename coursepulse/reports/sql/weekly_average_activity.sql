-- Halves go to even, in whole numbers: as a double, the mean would not be exactly a half.
WITH parts AS (
    SELECT num_week,
           sign(sum(s_all)) AS direction,
           count(s_all) AS n,
           abs(1000 * sum(s_all)) // nullif(n, 0) AS thousandths,
           abs(1000 * sum(s_all)) % nullif(n, 0) AS rest
    FROM user_logs
    GROUP BY num_week
)
SELECT num_week,
       direction * (thousandths + (2 * rest + thousandths % 2 > n)::INT) / 1000 AS avg_s_all
FROM parts
ORDER BY num_week NULLS LAST
