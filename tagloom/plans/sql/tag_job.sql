SELECT user_id,
       CASE job WHEN '1' THEN '学生' WHEN '2' THEN '公务员' WHEN '3' THEN '军人' WHEN '4' THEN '警察'
                WHEN '5' THEN '教师' WHEN '6' THEN '白领' ELSE '其他' END AS job_tag
FROM shop_users
