SELECT user_id,
       CASE WHEN r > 0 AND r <= 7 THEN '很少' WHEN r > 7 AND r <= 14 THEN '偶尔' ELSE '经常' END AS frequency
FROM (SELECT global_user_id AS user_id,
             CASE WHEN date_diff('day', min(log_date), max(log_date)) > 0
                  THEN count(*) / date_diff('day', min(log_date), max(log_date)) END AS r
      FROM ({{_hits}}) WHERE global_user_id IS NOT NULL GROUP BY global_user_id)
