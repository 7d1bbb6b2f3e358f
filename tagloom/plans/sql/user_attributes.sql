SELECT user_id, username, email, mobile, qq, birthday, money, source, last_address_id, big_customer_id
FROM shop_users
