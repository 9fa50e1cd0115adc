WITH weekly AS (
    SELECT courseid, userid, num_week, max(COLUMNS('^s_all$|_viewed$'))
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
    GROUP BY courseid, userid, num_week
)
SELECT *,
       avg(s_all) OVER so_far AS s_all_avg,
       avg(s_course_viewed) OVER so_far AS s_course_viewed_avg,
       avg(s_q_attempt_viewed) OVER so_far AS s_q_attempt_viewed_avg,
       avg(s_a_course_module_viewed) OVER so_far AS s_a_course_module_viewed_avg,
       avg(s_a_submission_status_viewed) OVER so_far AS s_a_submission_status_viewed_avg
FROM weekly
WINDOW so_far AS (PARTITION BY courseid, userid ORDER BY num_week)
