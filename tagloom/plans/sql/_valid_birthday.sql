SELECT user_id,
       CASE WHEN length(birthday) = 10 AND regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END AS d
FROM shop_users
