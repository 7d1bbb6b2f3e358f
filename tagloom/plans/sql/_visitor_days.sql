SELECT global_user_id AS user_id, log_date, count(*) AS n, min(sec) AS s0, max(sec) AS s1
FROM ({{_hits}}) WHERE global_user_id IS NOT NULL
GROUP BY global_user_id, log_date
