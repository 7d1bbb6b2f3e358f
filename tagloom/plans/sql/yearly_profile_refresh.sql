SELECT u.user_id, u.username, u.email, u.mobile, u.qq, j.job_tag AS job, m.marriage_tag AS marriage,
       p.political_tag AS political_face, n.nationality_tag AS nationality, a.age_group
FROM shop_users u
JOIN ({{tag_job}}) j USING (user_id)
JOIN ({{tag_marriage}}) m USING (user_id)
JOIN ({{tag_political_status}}) p USING (user_id)
JOIN ({{tag_nationality}}) n USING (user_id)
JOIN ({{tag_age_group}}) a USING (user_id)
