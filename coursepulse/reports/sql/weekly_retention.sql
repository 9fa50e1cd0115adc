WITH active AS (
    SELECT DISTINCT courseid, userid, num_week,
           min(num_week) OVER (PARTITION BY courseid, userid) AS start_week
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0
), cohorts AS (
    SELECT start_week, count(DISTINCT (courseid, userid)) AS cohort_size FROM active GROUP BY ALL
)
SELECT start_week, num_week::BIGINT - start_week AS weeks_since, cohort_size,
       count(*) AS active_count,
       active_count / cohort_size AS retention
FROM active
JOIN cohorts USING (start_week)
GROUP BY start_week, num_week, cohort_size
