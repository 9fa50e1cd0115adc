SELECT * REPLACE (
    translate(s_all_avg, ',', '.') AS s_all_avg
)
FROM user_logs
