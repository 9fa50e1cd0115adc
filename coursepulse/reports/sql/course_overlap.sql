WITH enrolments AS (
    SELECT courseid, userid, count(*) OVER (PARTITION BY courseid) AS size
    FROM (SELECT DISTINCT courseid, userid FROM user_logs)
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
)
SELECT a.courseid AS course_a, b.courseid AS course_b,
       count(*) AS common_students,
       common_students / (a.size + b.size - common_students) AS jaccard
FROM enrolments a
JOIN enrolments b ON a.userid = b.userid AND a.courseid < b.courseid
GROUP BY a.courseid, b.courseid, a.size, b.size
HAVING common_students >= 5
