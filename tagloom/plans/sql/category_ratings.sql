SELECT o.member_id AS user_id, g.cate_id AS category_id, count(*) AS rating
FROM shop_orders o
JOIN order_goods g ON g.c_order_sn = o.relation_order_sn
WHERE o.member_id IS NOT NULL AND g.cate_id IS NOT NULL
GROUP BY o.member_id, g.cate_id
