SELECT num_week, counter,
       count(*) AS value_count,
       quantile_disc(value, 0.5) AS p50,
       quantile_disc(value, 0.9) AS p90,
       quantile_disc(value, 0.99) AS p99
FROM user_logs UNPIVOT (value FOR counter IN (
    s_all, s_course_viewed, s_q_attempt_viewed,
    s_a_course_module_viewed, s_a_submission_status_viewed
))
WHERE num_week IS NOT NULL
GROUP BY num_week, counter
