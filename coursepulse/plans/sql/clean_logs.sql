WITH unreadable AS (
    SELECT DISTINCT text
    FROM (SELECT unnest([*COLUMNS('_avg$')]) AS text FROM user_logs)
    WHERE text IS NOT NULL
      AND NOT (regexp_full_match(text, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(try_cast(replace(text, ',', '.') AS FLOAT)), false))
)
SELECT * REPLACE (
    try_cast(replace(s_all_avg, ',', '.') AS FLOAT) AS s_all_avg,
    try_cast(replace(s_course_viewed_avg, ',', '.') AS FLOAT) AS s_course_viewed_avg,
    try_cast(replace(s_q_attempt_viewed_avg, ',', '.') AS FLOAT) AS s_q_attempt_viewed_avg,
    try_cast(replace(s_a_course_module_viewed_avg, ',', '.') AS FLOAT)
        AS s_a_course_module_viewed_avg,
    try_cast(replace(s_a_submission_status_viewed_avg, ',', '.') AS FLOAT)
        AS s_a_submission_status_viewed_avg
)
FROM user_logs
WHERE NOT EXISTS (
    FROM unreadable
    WHERE text IN (s_all_avg,
                   nullif(s_course_viewed_avg, ''),
                   nullif(s_q_attempt_viewed_avg, ''),
                   nullif(s_a_course_module_viewed_avg, ''),
                   nullif(s_a_submission_status_viewed_avg, ''))
)
