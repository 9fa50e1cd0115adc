SELECT courseid, userid,
       max(namer_level) FILTER (namer_level IN ('2', '3', '4', '5'))::INT AS grade,
       min(num_week) AS first_week,
       max(num_week) AS last_week,
       count(DISTINCT num_week) AS logged_weeks,
       count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks,
       coalesce(sum(s_all), 0)::BIGINT AS total_events,
       coalesce(sum(s_course_viewed), 0)::BIGINT AS course_views,
       coalesce(sum(s_q_attempt_viewed), 0)::BIGINT AS quiz_views,
       coalesce(sum(s_a_course_module_viewed), 0)::BIGINT AS module_views,
       coalesce(sum(s_a_submission_status_viewed), 0)::BIGINT AS submissions
FROM user_logs
WHERE courseid IS NOT NULL AND userid IS NOT NULL
GROUP BY ALL
