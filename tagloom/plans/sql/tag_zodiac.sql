SELECT user_id,
       CASE WHEN d IS NULL THEN NULL
            WHEN month(d) * 100 + day(d) < 121 THEN '摩羯座' WHEN month(d) * 100 + day(d) < 220 THEN '水瓶座'
            WHEN month(d) * 100 + day(d) < 321 THEN '双鱼座' WHEN month(d) * 100 + day(d) < 421 THEN '白羊座'
            WHEN month(d) * 100 + day(d) < 522 THEN '金牛座' WHEN month(d) * 100 + day(d) < 622 THEN '双子座'
            WHEN month(d) * 100 + day(d) < 723 THEN '巨蟹座' WHEN month(d) * 100 + day(d) < 824 THEN '狮子座'
            WHEN month(d) * 100 + day(d) < 924 THEN '处女座' WHEN month(d) * 100 + day(d) < 1024 THEN '天秤座'
            WHEN month(d) * 100 + day(d) < 1123 THEN '天蝎座' WHEN month(d) * 100 + day(d) < 1222 THEN '射手座'
            ELSE '摩羯座' END AS zodiac
FROM ({{_valid_birthday}})
