SELECT user_id,
       CASE WHEN d < 1 THEN '1天内' WHEN d < 7 THEN '7天内' WHEN d < 14 THEN '14天内' WHEN d < 30 THEN '30天内' END AS recency
FROM (SELECT user_id, date_diff('day', CAST(make_timestamp(last_login_time * 1000000) AS DATE), DATE '2024-07-01') AS d
      FROM shop_users)
