SELECT userid
FROM (SELECT userid, max(s_all) AS peak FROM user_logs GROUP BY ALL)
ORDER BY peak DESC NULLS FIRST, userid NULLS LAST
LIMIT 1
