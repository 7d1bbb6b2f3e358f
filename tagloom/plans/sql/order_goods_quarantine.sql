SELECT line_id, c_order_sn, product_id, product_name, cate_id,
       CASE WHEN c_order_sn IS NULL THEN 'null order number' ELSE 'no matching order' END AS reason
FROM order_goods
WHERE c_order_sn IS NULL
   OR (c_order_sn NOT IN (SELECT order_sn FROM shop_orders WHERE order_sn IS NOT NULL)
       AND c_order_sn NOT IN (SELECT relation_order_sn FROM shop_orders WHERE relation_order_sn IS NOT NULL))
