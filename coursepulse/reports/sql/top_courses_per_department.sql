WITH courses AS (
    SELECT name, courseid,
           coalesce(sum(s_all), 0)::BIGINT AS total_events,
           count(DISTINCT userid) AS student_count
    FROM user_logs
    JOIN departments ON id = depart
    WHERE courseid IS NOT NULL
    GROUP BY ALL
)
SELECT name,
       row_number() OVER (PARTITION BY name ORDER BY total_events DESC, courseid)::INT AS place,
       courseid, total_events, student_count
FROM courses
QUALIFY place <= 3
