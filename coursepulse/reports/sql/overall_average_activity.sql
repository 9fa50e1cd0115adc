SELECT avg(value::DOUBLE) AS total_average_activity,
       count(s_all_avg) - count(value) AS unreadable_count
FROM (
    SELECT s_all_avg,
           CASE WHEN regexp_full_match(s_all_avg,
                         ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
                 AND coalesce(isfinite(try_cast(replace(s_all_avg, ',', '.') AS FLOAT)), false)
                THEN try_cast(replace(s_all_avg, ',', '.') AS FLOAT) END AS value
    FROM user_logs
)
