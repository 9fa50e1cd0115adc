SELECT * EXCLUDE (batch_id, changed_at, received_at),
       count(*) OVER (PARTITION BY courseid, userid, num_week) AS version_count
FROM (SELECT DISTINCT * FROM log_updates)
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY courseid, userid, num_week ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
