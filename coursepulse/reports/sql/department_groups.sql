WITH RECURSIVE taught AS (
    SELECT DISTINCT courseid, id FROM user_logs JOIN departments ON id = depart
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM taught a JOIN taught b USING (courseid)
), reachable (id, member) AS (
    SELECT id, id FROM departments
    UNION
    SELECT id, other FROM reachable JOIN links ON one = member
)
SELECT id, name, min(member) AS group_id, count(*) AS group_size
FROM departments
JOIN reachable USING (id)
GROUP BY ALL
