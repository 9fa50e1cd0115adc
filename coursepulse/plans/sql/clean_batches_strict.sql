WITH unreadable AS (
    SELECT DISTINCT text
    FROM (SELECT unnest([*COLUMNS('_avg$')]) AS text FROM log_updates)
    WHERE text IS NOT NULL
      AND NOT (regexp_full_match(text, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(try_cast(replace(text, ',', '.') AS FLOAT)), false))
), checked AS (
    SELECT *, EXISTS (
        FROM unreadable
        WHERE text IN (s_all_avg,
                       nullif(s_course_viewed_avg, ''),
                       nullif(s_q_attempt_viewed_avg, ''),
                       nullif(s_a_course_module_viewed_avg, ''),
                       nullif(s_a_submission_status_viewed_avg, ''))
    ) AS faulty
    FROM log_updates
)
SELECT batch_id,
       count(*) AS row_count,
       count(*) FILTER (contains(s_all_avg, ',')) AS total_repaired,
       count(*) FILTER (
           contains(concat(s_course_viewed_avg, s_q_attempt_viewed_avg,
                           s_a_course_module_viewed_avg, s_a_submission_status_viewed_avg), ',')
       ) AS details_repaired,
       count(*) FILTER (faulty) AS faulty_rows,
       faulty_rows = 0 AS committed,
       CASE WHEN committed THEN avg(try_cast(replace(s_all_avg, ',', '.') AS FLOAT)::DOUBLE) END
           AS total_average_activity
FROM checked
GROUP BY batch_id
