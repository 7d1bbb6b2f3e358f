SELECT member_id AS user_id,
       avg(CAST(trunc(order_amount) AS BIGINT)) AS avg_amount,
       max(CAST(trunc(order_amount) AS BIGINT)) AS max_amount,
       max(finish_time) AS last_finish_time,
       count(*) AS n,
       count(order_sn) AS frequency,
       sum(order_amount) AS monetary
FROM shop_orders
WHERE member_id IS NOT NULL
GROUP BY member_id
