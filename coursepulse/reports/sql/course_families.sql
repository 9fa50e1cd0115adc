WITH RECURSIVE enrolments AS (
    SELECT courseid, userid, count(*) OVER (PARTITION BY courseid) AS size
    FROM (SELECT DISTINCT courseid, userid FROM user_logs)
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
), links AS (
    SELECT a.courseid AS one, b.courseid AS other
    FROM enrolments a
    JOIN enrolments b USING (userid)
    GROUP BY a.courseid, b.courseid, a.size, b.size
    HAVING count(*) >= 5 AND 10 * count(*) >= 3 * (a.size + b.size - count(*))
), reachable (courseid, member) AS (
    SELECT courseid, courseid FROM enrolments
    UNION
    SELECT courseid, other FROM reachable JOIN links ON one = member
)
SELECT courseid, min(member) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY courseid
