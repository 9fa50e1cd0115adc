SELECT name, namer_level, count(DISTINCT userid) AS student_count
FROM user_logs
JOIN departments ON id = depart
WHERE userid IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
GROUP BY ALL
