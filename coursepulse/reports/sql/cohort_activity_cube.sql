SELECT name_osno, name_formopril, leveled, kurs,
       grouping(name_osno, name_formopril, leveled, kurs)::INT AS rolled_up,
       count(*) AS log_rows,
       count(DISTINCT userid) AS student_count,
       avg(s_all) AS avg_s_all
FROM user_logs
GROUP BY CUBE (name_osno, name_formopril, leveled, kurs)
HAVING log_rows > 0
