SELECT courseid, num_week,
       count(*) AS value_count,
       quantile_cont(s_all::DOUBLE, 0.25) AS p25,
       quantile_cont(s_all::DOUBLE, 0.50) AS p50,
       quantile_cont(s_all::DOUBLE, 0.75) AS p75
FROM user_logs
WHERE courseid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
GROUP BY ALL
