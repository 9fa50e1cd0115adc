SELECT *
FROM user_logs
WHERE courseid IS NOT NULL
QUALIFY count(DISTINCT depart) OVER (PARTITION BY courseid) > 1
