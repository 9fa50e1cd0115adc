SELECT userid, courseid, name AS department_name
FROM user_logs
JOIN departments ON id = depart
