WITH steps AS (
    SELECT courseid, userid, num_week::BIGINT AS week,
           lead(num_week) OVER (PARTITION BY courseid, userid ORDER BY num_week) AS next_week
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
)
SELECT courseid, userid,
       (week + 1)::INT AS gap_start, next_week - 1 AS gap_end, next_week - week - 1 AS missing_weeks
FROM steps
WHERE next_week > week + 1
