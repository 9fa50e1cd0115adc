SELECT courseid, userid,
       max(num_week) AS last_week,
       max(num_week) FILTER (s_all > 0) AS last_active_week,
       coalesce(last_week::BIGINT - last_active_week, last_week::BIGINT - min(num_week) + 1)
           AS idle_weeks
FROM user_logs
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
GROUP BY courseid, userid
HAVING idle_weeks >= 3
