SELECT *
FROM user_logs
WHERE contains(concat(s_course_viewed_avg, s_q_attempt_viewed_avg,
                      s_a_course_module_viewed_avg, s_a_submission_status_viewed_avg), ',')
