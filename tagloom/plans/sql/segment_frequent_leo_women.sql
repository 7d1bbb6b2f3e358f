SELECT m.user_id, m.username, m.age_group, m.birthday, m.gender, m.job, m.last_address_id, m.nationality, m.marriage,
       m.political_status, m.qq, m.mobile, m.source, f.frequency AS browse_frequency, m.zodiac
FROM ({{_members}}) m
JOIN ({{tag_browse_frequency}}) f USING (user_id)
WHERE m.gender = '女' AND m.zodiac = '狮子座' AND f.frequency = '经常'
