SELECT num_week, counter,
       count(value) AS pair_count,
       CASE WHEN count(DISTINCT value) > 1
             AND count(DISTINCT namer_level) FILTER (value IS NOT NULL) > 1
            THEN corr(value, namer_level::INT) END AS correlation
FROM user_logs UNPIVOT INCLUDE NULLS (value FOR counter IN (
    s_all, s_course_viewed, s_q_attempt_viewed,
    s_a_course_module_viewed, s_a_submission_status_viewed
))
WHERE num_week IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
GROUP BY num_week, counter
