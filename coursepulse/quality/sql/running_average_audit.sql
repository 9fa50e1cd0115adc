WITH expected AS (
    SELECT courseid, userid, num_week,
           avg(max(s_all)) OVER (PARTITION BY courseid, userid ORDER BY num_week) AS expected_avg
    FROM user_logs
    WHERE num_week IS NOT NULL
    GROUP BY courseid, userid, num_week
)
SELECT DISTINCT courseid, userid, num_week, s_all_avg, expected_avg
FROM user_logs
JOIN expected USING (courseid, userid, num_week)
WHERE regexp_full_match(s_all_avg, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
  AND coalesce(isfinite(try_cast(replace(s_all_avg, ',', '.') AS FLOAT)), false)
  AND abs(try_cast(replace(s_all_avg, ',', '.') AS DOUBLE) - expected_avg) > 0.00015
