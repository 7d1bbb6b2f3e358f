SELECT user_id, log_date, duration
FROM ({{tag_browse_duration}})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY log_date DESC) = 1
