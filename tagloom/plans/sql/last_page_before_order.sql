WITH found AS (
    SELECT o.order_id, max({'at': h.log_time, 'log_id': h.log_id, 'url': h.loc_url}) AS hit
    FROM shop_orders o
    JOIN web_logs h ON h.global_user_id = o.member_id AND epoch_us(h.log_time) <= o.finish_time::HUGEINT * 1000000
    GROUP BY o.order_id
)
SELECT order_id, member_id AS user_id, hit.log_id AS log_id, hit.at AS log_time, hit.url AS loc_url,
       CASE WHEN contains(hit.url, 'index') THEN '首页'
            WHEN contains(hit.url, 'toMemberLogin') OR (contains(hit.url, 'Login') AND contains(hit.url, 'member')) THEN '登录页'
            WHEN contains(hit.url, 'itemList') THEN '分类页'
            WHEN contains(hit.url, 'product') THEN '商品页'
            WHEN contains(hit.url, 'orderList') OR contains(hit.url, 'myorder') THEN '我的订单页' END AS page_type
FROM shop_orders LEFT JOIN found USING (order_id)
