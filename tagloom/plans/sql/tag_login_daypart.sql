SELECT user_id,
       strftime(make_timestamp(last_login_time * 1000000), '%Y-%m-%d %H:%M:%S') AS login_time,
       CASE WHEN hour(make_timestamp(last_login_time * 1000000)) <= 7 THEN '0-7点'
            WHEN hour(make_timestamp(last_login_time * 1000000)) <= 12 THEN '8-12点'
            WHEN hour(make_timestamp(last_login_time * 1000000)) <= 17 THEN '13-17点'
            WHEN hour(make_timestamp(last_login_time * 1000000)) <= 21 THEN '18-21点'
            WHEN hour(make_timestamp(last_login_time * 1000000)) <= 23 THEN '22-24点' END AS daypart
FROM shop_users
