SELECT user_id, url, hits,
       CASE WHEN r <= 0.2 THEN '较少' WHEN r <= 0.5 THEN '一般' WHEN r <= 1 THEN '经常' ELSE '牛' END AS band
FROM ({{_login_use}})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hits DESC, url ASC) = 1
