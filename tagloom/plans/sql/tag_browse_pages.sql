SELECT DISTINCT user_id, page_type
FROM (SELECT global_user_id AS user_id,
             CASE WHEN contains(loc_url, 'index') THEN '首页'
                  WHEN contains(loc_url, 'toMemberLogin') OR (contains(loc_url, 'Login') AND contains(loc_url, 'member')) THEN '登录页'
                  WHEN contains(loc_url, 'itemList') THEN '分类页'
                  WHEN contains(loc_url, 'product') THEN '商品页'
                  WHEN contains(loc_url, 'orderList') OR contains(loc_url, 'myorder') THEN '我的订单页' END AS page_type
      FROM web_logs WHERE global_user_id IS NOT NULL)
WHERE page_type IS NOT NULL
