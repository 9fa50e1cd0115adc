SELECT courseid, count(*) AS estimated_rows
FROM user_logs
WHERE courseid IS NOT NULL
GROUP BY courseid
HAVING estimated_rows >= 0.0015 * (SELECT count(courseid) FROM user_logs)
