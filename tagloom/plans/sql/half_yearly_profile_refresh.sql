SELECT user_id, source FROM shop_users
