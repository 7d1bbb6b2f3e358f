SELECT user_id,
       CASE month(d) WHEN 1 THEN '水瓶座' WHEN 2 THEN '双鱼座' WHEN 3 THEN '白羊座' WHEN 4 THEN '金牛座'
                     WHEN 5 THEN '双子座' WHEN 6 THEN '巨蟹座' WHEN 7 THEN '狮子座' WHEN 8 THEN '处女座'
                     WHEN 9 THEN '天秤座' WHEN 10 THEN '天蝎座' WHEN 11 THEN '射手座' WHEN 12 THEN '摩羯座' END AS zodiac
FROM ({{_valid_birthday}})
