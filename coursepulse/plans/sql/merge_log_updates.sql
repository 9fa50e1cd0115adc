WITH winners AS (
    SELECT * EXCLUDE (update_id, batch_id, changed_at, received_at)
    FROM log_updates
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY courseid, userid, num_week ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT * FROM user_logs ANTI JOIN winners USING (courseid, userid, num_week)
UNION ALL
SELECT * FROM winners
