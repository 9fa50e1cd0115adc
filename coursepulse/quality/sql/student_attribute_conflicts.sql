WITH attributes AS (
    SELECT userid, name_osno, name_formopril, leveled,
           num_sem::VARCHAR AS num_sem, kurs::VARCHAR AS kurs
    FROM user_logs
    WHERE userid IS NOT NULL
), counted AS (
    SELECT userid, attribute, value, count(*) AS n
    FROM attributes UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (userid))))
    GROUP BY ALL
)
SELECT userid, attribute,
       count(*) AS value_count,
       first(value ORDER BY n DESC, value) AS main_value,
       max(n) AS main_rows
FROM counted
GROUP BY userid, attribute
HAVING value_count > 1
