SELECT user_id, n FROM ({{_buyers}})
