WITH logs AS MATERIALIZED (
    SELECT row_number() OVER () AS log_row, courseid, userid, num_week, COLUMNS('_avg$')
    FROM user_logs
), faults AS (
    SELECT *,
           CASE WHEN column_name = 's_all_avg' THEN 1 ELSE 2 END AS step,
           CASE WHEN raw_text = '' THEN CASE WHEN column_name = 's_all_avg' THEN 'empty' END
                WHEN NOT regexp_full_match(
                    raw_text, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *'
                ) THEN 'malformed'
                WHEN isfinite(try_cast(replace(raw_text, ',', '.') AS FLOAT)) THEN NULL
                ELSE 'out_of_range' END AS reason
    FROM (UNPIVOT logs ON COLUMNS('_avg$') INTO NAME column_name VALUE raw_text)
)
SELECT step, column_name, raw_text, reason, courseid, userid, num_week
FROM faults
WHERE reason IS NOT NULL
QUALIFY step = min(step) OVER (PARTITION BY log_row)
