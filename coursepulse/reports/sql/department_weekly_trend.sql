WITH weekly AS (
    SELECT name, num_week,
           coalesce(sum(s_all), 0)::BIGINT AS total_events,
           count(DISTINCT userid) FILTER (s_all > 0) AS active_students
    FROM user_logs
    JOIN departments ON id = depart
    WHERE num_week IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       this.total_events - max(past.total_events) FILTER (past.num_week = this.num_week::BIGINT - 1)
           AS weekly_change,
       avg(past.total_events) FILTER (past.num_week >= this.num_week::BIGINT - 3) AS moving_avg,
       sum(past.total_events)::BIGINT AS running_total
FROM weekly this
JOIN weekly past ON past.name IS NOT DISTINCT FROM this.name AND past.num_week <= this.num_week
GROUP BY this.name, this.num_week, this.total_events, this.active_students
