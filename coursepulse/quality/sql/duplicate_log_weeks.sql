SELECT courseid, userid, num_week, count(*) AS row_count, count(DISTINCT user_logs) AS version_count
FROM user_logs
GROUP BY courseid, userid, num_week
HAVING row_count > 1 OR courseid IS NULL OR userid IS NULL OR num_week IS NULL
