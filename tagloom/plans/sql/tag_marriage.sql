SELECT user_id, CASE marriage WHEN '1' THEN '未婚' WHEN '2' THEN '已婚' WHEN '3' THEN '离异' ELSE '其他' END AS marriage_tag
FROM shop_users
