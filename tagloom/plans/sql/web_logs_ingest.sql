SELECT log_id, global_user_id, loc_url, log_time, log_date FROM ({{_hits}})
