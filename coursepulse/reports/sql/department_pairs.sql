WITH taught AS (
    SELECT id, name,
           list_distinct(list(courseid)) AS courses,
           list_distinct(list(userid)) AS students
    FROM user_logs
    JOIN departments ON id = depart
    GROUP BY ALL
)
SELECT a.id AS depart_a, b.id AS depart_b, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.courses, b.courses)) AS common_courses,
       len(list_intersect(a.students, b.students)) AS common_students
FROM taught a
JOIN taught b ON a.id < b.id
WHERE common_courses > 0
