SELECT user_id, strftime(make_timestamp(register_time * 1000000), '%Y-%m-%d %H:%M:%S') AS register_time_text
FROM shop_users
