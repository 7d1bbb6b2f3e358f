SELECT u.user_id, username, email, mobile, qq, b.d AS birthday,
       CASE WHEN regexp_full_match(money, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(money AS DECIMAL(18, 2)) END AS money,
       source, last_address_id, big_customer_id, gender, job, marriage, nationality, political_face,
       to_timestamp(register_time) AS register_time, to_timestamp(last_login_time) AS last_login_time
FROM shop_users u JOIN ({{_valid_birthday}}) b USING (user_id)
