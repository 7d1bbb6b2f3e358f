SELECT order_id, member_id, order_sn, relation_order_sn, order_amount, to_timestamp(finish_time) AS finish_time,
       payment_code, order_status,
       coalesce(order_sn IS NOT NULL AND count(*) OVER (PARTITION BY order_sn) > 1, false) AS resubmitted
FROM shop_orders
