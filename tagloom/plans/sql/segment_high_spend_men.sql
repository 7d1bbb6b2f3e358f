SELECT m.user_id, m.username, m.age_group, m.birthday, m.gender, m.job, m.last_address_id, m.nationality, m.marriage,
       m.political_status, m.qq, m.mobile, m.source, x.band AS max_order_amount
FROM ({{_members}}) m
JOIN ({{tag_max_order_amount}}) x USING (user_id)
WHERE m.gender = '男' AND m.age_group = '80后' AND x.band = '最高：5000-9999'
