WITH views AS (
    SELECT user_id, product_id, min(log_time) AS viewed
    FROM ({{_product_hits}}) WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(*) FILTER (WHERE bought) AS converted,
       count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM (SELECT v.product_id,
             EXISTS (SELECT 1 FROM shop_orders o JOIN order_goods g ON g.c_order_sn = o.order_sn
                     WHERE o.member_id = v.user_id AND g.product_id = v.product_id
                       AND o.finish_time::HUGEINT * 1000000 >= epoch_us(v.viewed)) AS bought
      FROM views v)
GROUP BY product_id
