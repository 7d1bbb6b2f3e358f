SELECT global_user_id AS user_id, loc_url AS url, count(*) AS hits,
       count(*) / (date_diff('day', min(log_date), max(log_date)) + 1) AS r
FROM ({{_hits}})
WHERE global_user_id IS NOT NULL AND ends_with(loc_url, 'login.html')
GROUP BY global_user_id, loc_url
