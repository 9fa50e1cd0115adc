SELECT courseid, userid, num_week, name_osno AS funding_code,
       coalesce(MAP {'1': 'бюджет', '2': 'контракт'}[name_osno], name_osno) AS name_osno
FROM user_logs
