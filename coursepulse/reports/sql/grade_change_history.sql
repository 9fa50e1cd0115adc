WITH enrolments AS (
    SELECT courseid, userid,
           max(namer_level) FILTER (namer_level IN ('2', '3', '4', '5'))::INT AS grade
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT update_id, courseid, userid, make_timestamp(epoch_us(changed_at)) AS changed_at,
       coalesce(lag(namer_level) OVER history, grade::VARCHAR) AS old_grade,
       namer_level AS new_grade
FROM (SELECT DISTINCT * FROM log_updates)
LEFT JOIN enrolments USING (courseid, userid)
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
WINDOW history AS (PARTITION BY courseid, userid ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY old_grade IS DISTINCT FROM new_grade
