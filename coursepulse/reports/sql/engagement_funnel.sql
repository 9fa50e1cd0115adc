WITH stage_1 AS (
    SELECT *, min(num_week) FILTER (s_course_viewed > 0)
                  OVER (PARTITION BY courseid, userid) AS course_week
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
), stage_2 AS (
    SELECT *, min(num_week) FILTER (s_a_course_module_viewed > 0 AND num_week >= course_week)
                  OVER (PARTITION BY courseid, userid) AS module_week
    FROM stage_1
), stage_3 AS (
    SELECT *, min(num_week) FILTER (s_q_attempt_viewed > 0 AND num_week >= module_week)
                  OVER (PARTITION BY courseid, userid) AS quiz_week
    FROM stage_2
), stage_4 AS (
    SELECT *, min(num_week) FILTER (s_a_submission_status_viewed > 0 AND num_week >= quiz_week)
                  OVER (PARTITION BY courseid, userid) AS submission_week
    FROM stage_3
)
SELECT courseid,
       count(DISTINCT userid) AS enrolled,
       count(DISTINCT userid) FILTER (course_week IS NOT NULL) AS viewed_course,
       count(DISTINCT userid) FILTER (module_week IS NOT NULL) AS viewed_module,
       count(DISTINCT userid) FILTER (quiz_week IS NOT NULL) AS viewed_quiz,
       count(DISTINCT userid) FILTER (submission_week IS NOT NULL) AS submitted
FROM stage_4
GROUP BY courseid
