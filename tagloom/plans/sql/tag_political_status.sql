SELECT user_id, CASE political_face WHEN '1' THEN '群众' WHEN '2' THEN '党员' WHEN '3' THEN '无党派人士' ELSE '未知' END AS political_tag
FROM shop_users
