WITH centred AS (
    SELECT courseid, num_week, userid, s_all,
           median(s_all::DOUBLE) OVER (PARTITION BY courseid, num_week) AS median_events
    FROM user_logs
    WHERE courseid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
)
SELECT *, median(abs(s_all - median_events)) OVER classmates AS deviation
FROM centred
WINDOW classmates AS (PARTITION BY courseid, num_week)
QUALIFY count(*) OVER classmates >= 10 AND s_all - median_events > 10 * greatest(deviation, 1)
