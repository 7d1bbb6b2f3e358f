WITH RECURSIVE contacts AS (
    SELECT user_id, kind, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM (SELECT user_id, 'email' AS kind, email AS value FROM shop_users
          UNION ALL SELECT user_id, 'mobile', mobile FROM shop_users
          UNION ALL SELECT user_id, 'qq', qq FROM shop_users)
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM contacts a JOIN contacts b USING (kind, value) WHERE value <> ''
), reached AS (
    SELECT user_id, user_id AS other FROM shop_users
    UNION
    SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY user_id
