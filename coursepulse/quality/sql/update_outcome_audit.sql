WITH logged AS (
    SELECT courseid, userid, num_week, list(user_logs) AS log_rows FROM user_logs GROUP BY ALL
), delivered AS (
    SELECT DISTINCT update_id, batch_id, changed_at, courseid, userid, num_week,
           struct_pack(*COLUMNS(* EXCLUDE (update_id, batch_id, changed_at, received_at)))
               AS new_row
    FROM log_updates
), outcomes AS (
    SELECT batch_id,
           CASE WHEN courseid IS NULL OR userid IS NULL OR num_week IS NULL THEN 'unkeyed'
                WHEN row_number() OVER newest_first > 1 THEN 'superseded'
                WHEN log_rows IS NULL THEN 'inserted'
                WHEN log_rows IS NOT DISTINCT FROM [new_row] THEN 'unchanged'
                ELSE 'corrected' END AS outcome
    FROM delivered
    LEFT JOIN logged USING (courseid, userid, num_week)
    WINDOW newest_first AS (
        PARTITION BY courseid, userid, num_week ORDER BY changed_at DESC NULLS LAST, update_id DESC
    )
)
SELECT batch_id,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'corrected') AS corrected,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'unkeyed') AS unkeyed
FROM outcomes
GROUP BY batch_id
