SELECT courseid, userid, num_week, COLUMNS('_avg$'),
       coalesce(contains(s_all_avg, ','), false) AS in_total,
       contains(concat(s_course_viewed_avg, s_q_attempt_viewed_avg,
                       s_a_course_module_viewed_avg, s_a_submission_status_viewed_avg), ',')
           AS in_details
FROM user_logs
WHERE in_total OR in_details
