SELECT u.user_id, u.username, a.age_group, u.birthday, g.gender_tag AS gender, j.job_tag AS job, u.last_address_id,
       n.nationality_tag AS nationality, m.marriage_tag AS marriage, p.political_tag AS political_status,
       u.qq, u.mobile, u.source, z.zodiac
FROM shop_users u
JOIN ({{tag_gender}}) g USING (user_id)
JOIN ({{tag_job}}) j USING (user_id)
JOIN ({{tag_marriage}}) m USING (user_id)
JOIN ({{tag_nationality}}) n USING (user_id)
JOIN ({{tag_political_status}}) p USING (user_id)
JOIN ({{tag_age_group}}) a USING (user_id)
JOIN ({{tag_zodiac}}) z USING (user_id)
