SELECT user_id,
       CASE nationality WHEN '1' THEN '中国大陆' WHEN '2' THEN '中国香港' WHEN '3' THEN '中国澳门'
                        WHEN '4' THEN '中国台湾' WHEN '5' THEN '其他' ELSE '未知' END AS nationality_tag
FROM shop_users
