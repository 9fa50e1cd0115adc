SELECT count(*) AS shared_course_count
FROM (
    SELECT courseid
    FROM user_logs
    LEFT JOIN departments ON id = depart
    WHERE courseid IS NOT NULL
    GROUP BY courseid
    HAVING min(depart) < max(depart) AND count(id) > 0
)
