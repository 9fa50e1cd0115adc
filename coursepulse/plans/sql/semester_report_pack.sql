WITH named AS (
    FROM user_logs JOIN departments ON id = depart
), shared AS (
    SELECT courseid
    FROM user_logs
    LEFT JOIN departments ON id = depart
    WHERE courseid IS NOT NULL
    GROUP BY courseid
    HAVING min(depart) < max(depart) AND count(id) > 0
)
SELECT count(DISTINCT depart) AS department_count,
       (SELECT name FROM named GROUP BY name
        ORDER BY count(DISTINCT courseid) DESC, name NULLS LAST LIMIT 1) AS most_courses,
       (SELECT name FROM named WHERE namer_level = '5' GROUP BY name
        ORDER BY count(DISTINCT userid) DESC, name NULLS LAST LIMIT 1) AS most_excellent,
       (SELECT name FROM named WHERE namer_level = '2' GROUP BY name
        ORDER BY count(DISTINCT userid) DESC, name NULLS LAST LIMIT 1) AS most_failing,
       (SELECT count(*) FROM shared) AS shared_course_count,
       (SELECT userid FROM (SELECT userid, max(s_all) AS peak FROM user_logs GROUP BY ALL)
        ORDER BY peak DESC NULLS FIRST, userid NULLS LAST LIMIT 1) AS most_active_userid,
       count(DISTINCT userid) FILTER (namer_level = '2') AS students_2,
       count(DISTINCT userid) FILTER (namer_level = '3') AS students_3,
       count(DISTINCT userid) FILTER (namer_level = '4') AS students_4,
       count(DISTINCT userid) FILTER (namer_level = '5') AS students_5
FROM user_logs
