SELECT name, count(DISTINCT userid) AS student_count
FROM user_logs
JOIN departments ON id = depart
WHERE namer_level = '5'
GROUP BY name
ORDER BY student_count DESC, name NULLS LAST
LIMIT 1
