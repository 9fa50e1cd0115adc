WITH delays AS (
    SELECT DISTINCT update_id,
           make_timestamp(epoch_us(changed_at))::DATE AS change_date,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS seconds
    FROM log_updates
    WHERE changed_at IS NOT NULL
)
SELECT change_date,
       count(*) AS update_count,
       count(*) FILTER (seconds > 86400) AS late_count,
       max(seconds) AS max_delay_seconds
FROM delays
GROUP BY change_date
