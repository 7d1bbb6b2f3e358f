SELECT b.user_id, r.payment_code
FROM (SELECT DISTINCT member_id AS user_id FROM shop_orders WHERE member_id IS NOT NULL) b
LEFT JOIN (
    SELECT member_id, payment_code,
           row_number() OVER (PARTITION BY member_id ORDER BY n DESC, payment_code ASC) AS rn
    FROM (SELECT member_id, payment_code, count(*) AS n FROM shop_orders
          WHERE member_id IS NOT NULL AND payment_code IS NOT NULL GROUP BY member_id, payment_code)
) r ON r.member_id = b.user_id AND r.rn = 1
