SELECT * FROM user_logs WHERE contains(s_all_avg, ',')
