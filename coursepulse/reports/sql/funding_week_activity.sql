SELECT name_osno AS funding_code,
       coalesce(MAP {'1': 'бюджет', '2': 'контракт'}[name_osno], name_osno) AS name_osno,
       num_week AS week_number,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM user_logs
GROUP BY user_logs.name_osno, num_week
