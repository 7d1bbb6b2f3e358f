SELECT user_id,
       CASE WHEN d <= 7 THEN '近7天' WHEN d <= 14 THEN '近2周' WHEN d <= 30 THEN '近1月' WHEN d <= 60 THEN '近2月'
            WHEN d <= 90 THEN '近3月' WHEN d <= 120 THEN '近4月' WHEN d <= 150 THEN '近5月' ELSE '近半年' END AS cycle
FROM (SELECT user_id, date_diff('day', CAST(make_timestamp(last_finish_time * 1000000) AS DATE), DATE '2024-07-01') AS d
      FROM ({{_buyers}}))
