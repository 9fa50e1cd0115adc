WITH scores AS (
    SELECT name,
           count(DISTINCT courseid) AS course_count,
           count(DISTINCT userid) AS student_count,
           count(DISTINCT userid) FILTER (namer_level = '5') / nullif(student_count, 0)
               AS excellent_share,
           count(DISTINCT userid) FILTER (namer_level = '2') / nullif(student_count, 0)
               AS failing_share,
           avg(s_all) AS avg_s_all
    FROM user_logs
    JOIN departments ON id = depart
    GROUP BY name
)
SELECT *,
       CASE WHEN failing_share IS NOT NULL
            THEN rank() OVER (ORDER BY failing_share DESC NULLS LAST) END AS failing_rank
FROM scores
