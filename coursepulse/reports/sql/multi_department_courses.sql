SELECT courseid, count(DISTINCT depart) AS department_count
FROM user_logs
GROUP BY courseid
HAVING department_count > 1
