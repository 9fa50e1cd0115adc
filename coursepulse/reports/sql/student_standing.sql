WITH enrolments AS (
    SELECT courseid, userid,
           max(namer_level) FILTER (namer_level IN ('2', '3', '4', '5'))::INT AS grade
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT userid,
       count(*) AS course_count,
       count(grade) AS graded_count,
       count(*) FILTER (grade = 2) AS failed_count,
       avg(grade) AS mean_grade,
       CASE WHEN graded_count = 0 THEN 'ungraded'
            WHEN failed_count > 0 THEN 'failing'
            WHEN mean_grade = 5 THEN 'excellent'
            ELSE 'passing' END AS standing
FROM enrolments
GROUP BY userid
