WITH enrolments AS (
    SELECT courseid, userid,
           max(namer_level) FILTER (namer_level IN ('2', '3', '4', '5'))::INT AS grade
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT grade, num_week,
       count(DISTINCT (courseid, userid)) AS enrolment_count,
       count(DISTINCT (courseid, userid)) FILTER (s_all > 0) / enrolment_count AS active_share,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM user_logs
JOIN enrolments USING (courseid, userid)
WHERE grade IS NOT NULL AND num_week IS NOT NULL
GROUP BY grade, num_week
