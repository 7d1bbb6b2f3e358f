SELECT user_id, log_date,
       CASE WHEN (s1 - s0) / 60.0 / n <= 1 THEN '1分钟内' WHEN (s1 - s0) / 60.0 / n <= 5 THEN '1-5分钟' ELSE '5分钟以上' END AS duration
FROM ({{_visitor_days}})
