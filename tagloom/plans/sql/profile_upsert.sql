SELECT coalesce(u.user_id, p.user_id) AS user_id,
       CASE WHEN u.user_id IS NOT NULL THEN u.gender ELSE p.gender END AS gender,
       CASE WHEN u.user_id IS NOT NULL THEN u.age_group ELSE p.age_group END AS age_group,
       CASE WHEN u.user_id IS NOT NULL THEN u.job ELSE p.job END AS job,
       CASE WHEN u.user_id IS NOT NULL THEN u.marriage ELSE p.marriage END AS marriage,
       CASE WHEN u.user_id IS NOT NULL THEN u.nationality ELSE p.nationality END AS nationality,
       CASE WHEN u.user_id IS NOT NULL THEN u.political_face ELSE p.political_face END AS political_face,
       p.consumption_cycle,
       p.spending_power,
       CASE WHEN u.user_id IS NOT NULL THEN to_timestamp(1719792000) ELSE p.updated_at END AS updated_at
FROM profile_tags p
FULL JOIN (
    SELECT s.user_id, g.gender_tag AS gender, a.age_group, j.job_tag AS job, m.marriage_tag AS marriage,
           n.nationality_tag AS nationality, t.political_tag AS political_face
    FROM shop_users s
    JOIN ({{tag_gender}}) g USING (user_id)
    JOIN ({{tag_age_group}}) a USING (user_id)
    JOIN ({{tag_job}}) j USING (user_id)
    JOIN ({{tag_marriage}}) m USING (user_id)
    JOIN ({{tag_nationality}}) n USING (user_id)
    JOIN ({{tag_political_status}}) t USING (user_id)
) u ON u.user_id = p.user_id
