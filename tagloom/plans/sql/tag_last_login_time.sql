SELECT user_id, strftime(make_timestamp(last_login_time * 1000000), '%Y-%m-%d %H:%M:%S') AS last_login_text
FROM shop_users
