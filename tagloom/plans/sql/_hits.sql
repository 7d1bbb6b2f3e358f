SELECT DISTINCT log_id, global_user_id, loc_url, log_time,
       DATE '1970-01-01' + CAST(epoch_us(log_time) // 86400000000 AS INTEGER) AS log_date,
       epoch_us(log_time) // 1000000 AS sec
FROM web_logs
