SELECT userid, sum(s_all)::BIGINT AS total_events
FROM user_logs
WHERE userid IS NOT NULL
GROUP BY userid
ORDER BY total_events DESC NULLS LAST, userid
LIMIT 1
