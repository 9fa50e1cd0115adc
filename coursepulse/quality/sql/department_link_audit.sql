SELECT depart, name,
       CASE WHEN depart IS NULL THEN 'missing' WHEN id IS NULL THEN 'orphan' ELSE 'used' END
           AS status,
       count(*) AS log_rows,
       count(DISTINCT courseid) AS course_count
FROM user_logs
LEFT JOIN departments ON id = depart
GROUP BY ALL
UNION ALL
SELECT id, name, 'unused', 0, 0
FROM departments
ANTI JOIN user_logs ON id = depart
