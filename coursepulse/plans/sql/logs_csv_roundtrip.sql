-- Nothing may be lost or changed on the way.
SELECT * FROM user_logs
