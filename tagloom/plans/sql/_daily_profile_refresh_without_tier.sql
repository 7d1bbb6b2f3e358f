WITH keys AS (
    SELECT user_id FROM shop_users
    UNION SELECT member_id FROM shop_orders WHERE member_id IS NOT NULL
    UNION SELECT global_user_id FROM web_logs WHERE global_user_id IS NOT NULL
)
SELECT k.user_id, u.last_address_id, u.big_customer_id, u.money, l.last_login_text AS last_login_time,
       d.daypart AS login_daypart, p.payment_code, a.band AS avg_order_amount, x.band AS max_order_amount,
       g.goods_bought, w.browse_pages, w.browse_frequency, w.browse_duration, w.login_frequency
FROM keys k
LEFT JOIN shop_users u ON u.user_id = k.user_id
LEFT JOIN ({{tag_last_login_time}}) l ON l.user_id = k.user_id
LEFT JOIN ({{tag_login_daypart}}) d ON d.user_id = k.user_id
LEFT JOIN ({{tag_payment_method}}) p ON p.user_id = k.user_id
LEFT JOIN ({{tag_avg_order_amount}}) a ON a.user_id = k.user_id
LEFT JOIN ({{tag_max_order_amount}}) x ON x.user_id = k.user_id
LEFT JOIN ({{goods_bought_profile}}) g ON g.user_id = k.user_id
LEFT JOIN ({{weblog_tags}}) w ON w.user_id = k.user_id
