SELECT courseid,
       count(DISTINCT depart) AS department_count,
       string_agg(DISTINCT name, ', ' ORDER BY name) AS departments
FROM user_logs
LEFT JOIN departments ON id = depart
WHERE courseid IS NOT NULL
GROUP BY courseid
HAVING min(depart) < max(depart) AND count(id) > 0
