WITH peaks AS (
    SELECT courseid, num_week
    FROM user_logs
    WHERE num_week IS NOT NULL
    GROUP BY courseid, num_week
    QUALIFY row_number() OVER (
        PARTITION BY courseid ORDER BY avg(s_all) DESC NULLS LAST, num_week
    ) = 1
)
SELECT courseid, name_osno AS funding_code,
       coalesce(MAP {'1': 'бюджет', '2': 'контракт'}[name_osno], name_osno) AS name_osno,
       num_week AS week_number,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM user_logs
JOIN peaks USING (courseid, num_week)
GROUP BY courseid, user_logs.name_osno, num_week
