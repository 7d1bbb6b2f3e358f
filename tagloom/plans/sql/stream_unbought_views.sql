SELECT log_id, user_id, product_id, log_time AS viewed_at
FROM ({{_product_hits}}) v
WHERE product_id IS NOT NULL AND log_time + INTERVAL 24 HOUR <= TIMESTAMP '2024-07-01'
  AND NOT EXISTS (SELECT 1 FROM shop_orders o JOIN order_goods g ON g.c_order_sn = o.order_sn
                  WHERE o.member_id = v.user_id AND g.product_id = v.product_id
                    AND o.finish_time::HUGEINT * 1000000 BETWEEN epoch_us(v.log_time) AND epoch_us(v.log_time) + 86400000000)
