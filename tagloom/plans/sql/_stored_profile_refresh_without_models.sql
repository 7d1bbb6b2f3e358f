WITH accounts AS (
    SELECT * FROM ({{once_profile_build}}) JOIN ({{yearly_profile_refresh}}) USING (user_id)
    JOIN ({{half_yearly_profile_refresh}}) USING (user_id)
)
SELECT user_id,
       CASE WHEN a.user_id IS NULL THEN p.gender ELSE a.gender END AS gender, a.birthday, a.zodiac, a.register_time,
       a.username, a.email, a.mobile, a.qq,
       CASE WHEN a.user_id IS NULL THEN p.job ELSE a.job END AS job,
       CASE WHEN a.user_id IS NULL THEN p.marriage ELSE a.marriage END AS marriage,
       CASE WHEN a.user_id IS NULL THEN p.political_face ELSE a.political_face END AS political_face,
       CASE WHEN a.user_id IS NULL THEN p.nationality ELSE a.nationality END AS nationality,
       CASE WHEN a.user_id IS NULL THEN p.age_group ELSE a.age_group END AS age_group,
       a.source,
       CASE WHEN w.user_id IS NULL THEN p.consumption_cycle ELSE w.consumption_cycle END AS consumption_cycle,
       d.* EXCLUDE (user_id),
       CASE WHEN d.user_id IS NULL THEN p.updated_at ELSE TIMESTAMPTZ '2024-07-01 00:00:00+00' END AS updated_at
FROM profile_tags p FULL JOIN accounts a USING (user_id)
FULL JOIN ({{weekly_profile_refresh}}) w USING (user_id)
FULL JOIN ({{_daily_profile_refresh_without_tier}}) d USING (user_id)
