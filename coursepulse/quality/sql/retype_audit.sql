WITH averages AS (
    SELECT column_name
    FROM information_schema.columns
    WHERE table_name = 'user_logs' AND ends_with(column_name, '_avg')
), texts AS (
    SELECT column_name, try_cast(replace(text, ',', '.') AS FLOAT) AS value,
           CASE WHEN text IS NULL THEN 'null'
                WHEN text = '' THEN 'empty'
                WHEN regexp_full_match(text,
                         ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(value) THEN 'readable'
                ELSE 'junk' END AS kind
    FROM user_logs UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_avg$')))
)
SELECT column_name,
       count(*) FILTER (kind = 'null') AS null_count,
       count(*) FILTER (kind = 'empty') AS empty_count,
       count(*) FILTER (kind = 'readable') AS readable_count,
       count(*) FILTER (kind = 'junk') AS junk_count,
       min(value) FILTER (kind = 'readable') AS min_value,
       max(value) FILTER (kind = 'readable') AS max_value,
       junk_count = 0 AND (column_name <> 's_all_avg' OR empty_count = 0) AS can_retype
FROM averages
LEFT JOIN texts USING (column_name)
GROUP BY column_name
