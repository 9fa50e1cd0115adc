WITH enrolments AS (
    SELECT courseid, userid,
           max(namer_level) FILTER (namer_level IN ('2', '3', '4', '5'))::INT AS grade,
           coalesce(sum(s_all), 0)::BIGINT AS total_events
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT courseid,
       count(*) AS student_count,
       count(*) FILTER (grade = 2) AS grade_2,
       count(*) FILTER (grade = 3) AS grade_3,
       count(*) FILTER (grade = 4) AS grade_4,
       count(*) FILTER (grade = 5) AS grade_5,
       avg((grade > 2)::INT) AS pass_rate,
       avg(grade) AS mean_grade,
       median(total_events::DOUBLE) AS median_events
FROM enrolments
GROUP BY courseid
