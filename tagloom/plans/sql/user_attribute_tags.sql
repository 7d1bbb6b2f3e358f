SELECT u.user_id, g.gender_tag AS gender, j.job_tag AS job, m.marriage_tag AS marriage, n.nationality_tag AS nationality,
       p.political_tag AS political_status, r.register_time_text AS register_time, l.last_login_text AS last_login_time,
       a.age_group, z.zodiac, dp.daypart AS login_daypart, rc.recency AS login_recency
FROM shop_users u
JOIN ({{tag_gender}}) g USING (user_id)
JOIN ({{tag_job}}) j USING (user_id)
JOIN ({{tag_marriage}}) m USING (user_id)
JOIN ({{tag_nationality}}) n USING (user_id)
JOIN ({{tag_political_status}}) p USING (user_id)
JOIN ({{tag_register_time}}) r USING (user_id)
JOIN ({{tag_last_login_time}}) l USING (user_id)
JOIN ({{tag_age_group}}) a USING (user_id)
JOIN ({{tag_zodiac}}) z USING (user_id)
JOIN ({{tag_login_daypart}}) dp USING (user_id)
JOIN ({{tag_login_recency}}) rc USING (user_id)
