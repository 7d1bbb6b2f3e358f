SELECT payment_code, age_group, zodiac,
       grouping(payment_code) = 1 AS all_payment_codes, grouping(age_group) = 1 AS all_age_groups,
       grouping(zodiac) = 1 AS all_zodiacs,
       count(*) AS orders, sum(order_amount)::DECIMAL(28, 2) AS revenue
FROM shop_orders o
LEFT JOIN ({{tag_age_group}}) a ON a.user_id = o.member_id
LEFT JOIN ({{tag_zodiac}}) z ON z.user_id = o.member_id
GROUP BY CUBE (payment_code, age_group, zodiac)
