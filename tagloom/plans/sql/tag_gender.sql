SELECT user_id, CASE gender WHEN '1' THEN '男' WHEN '2' THEN '女' ELSE '未知' END AS gender_tag
FROM shop_users
