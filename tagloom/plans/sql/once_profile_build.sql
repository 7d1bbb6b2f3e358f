SELECT u.user_id, g.gender_tag AS gender, u.birthday, z.zodiac, r.register_time_text AS register_time
FROM shop_users u
JOIN ({{tag_gender}}) g USING (user_id)
JOIN ({{tag_zodiac}}) z USING (user_id)
JOIN ({{tag_register_time}}) r USING (user_id)
