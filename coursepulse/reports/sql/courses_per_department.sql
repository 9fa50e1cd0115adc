SELECT name, count(DISTINCT courseid) AS course_count
FROM user_logs
JOIN departments ON id = depart
GROUP BY name
