SELECT user_id,
       CASE WHEN avg_amount >= 0 AND avg_amount <= 999 THEN '单价：0-999'
            WHEN avg_amount > 999 AND avg_amount <= 2999 THEN '单价：1000-2999'
            WHEN avg_amount > 2999 AND avg_amount <= 4999 THEN '单价：3000-4999'
            WHEN avg_amount > 4999 AND avg_amount <= 9999 THEN '单价：5000-9999'
            ELSE '单价：10000-' END AS band
FROM ({{_buyers}})
