WITH weeks AS (
    SELECT courseid, userid, num_week, max(s_all) AS events
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
    GROUP BY ALL
), idle AS (
    SELECT *, num_week - row_number() OVER (PARTITION BY courseid, userid ORDER BY num_week) AS run
    FROM weeks
    WHERE events = 0
), streaks AS (
    SELECT courseid, userid,
           min(num_week) AS start_week, max(num_week) AS end_week, count(*) AS idle_weeks
    FROM idle
    GROUP BY courseid, userid, run
)
SELECT *,
       EXISTS (
           FROM weeks
           WHERE weeks.courseid = streaks.courseid AND weeks.userid = streaks.userid
             AND num_week > end_week AND events > 0
       ) AS came_back
FROM streaks
WHERE idle_weeks >= 3
