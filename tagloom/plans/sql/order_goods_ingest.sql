SELECT line_id, c_order_sn, product_id, product_name, cate_id
FROM order_goods
WHERE c_order_sn IS NOT NULL
  AND (c_order_sn IN (SELECT order_sn FROM shop_orders WHERE order_sn IS NOT NULL)
       OR c_order_sn IN (SELECT relation_order_sn FROM shop_orders WHERE relation_order_sn IS NOT NULL))
