SELECT user_id,
       CASE WHEN max_amount >= 0 AND max_amount <= 999 THEN '最高：0-999'
            WHEN max_amount > 999 AND max_amount <= 2999 THEN '最高：1000-2999'
            WHEN max_amount > 2999 AND max_amount <= 4999 THEN '最高：3000-4999'
            WHEN max_amount > 4999 AND max_amount <= 9999 THEN '最高：5000-9999'
            ELSE '最高：10000-' END AS band
FROM ({{_buyers}})
