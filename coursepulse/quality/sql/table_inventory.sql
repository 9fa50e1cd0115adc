SELECT 'user_logs' AS table_name, count(*) AS row_count FROM user_logs
UNION ALL
SELECT 'departments', count(*) FROM departments
