WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_vatt, '\d{4}-\d\d-\d\d')
                THEN try_strptime(date_vatt, '%Y-%m-%d')
                WHEN regexp_full_match(date_vatt, '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(date_vatt, '%d.%m.%Y') END AS assessed
    FROM user_logs
    WHERE num_week IS NOT NULL
)
SELECT name_osno AS funding_code,
       week(assessed) - num_week AS weeks_before,
       count(*) AS log_rows,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM dated
WHERE year(assessed) >= 1
GROUP BY ALL
