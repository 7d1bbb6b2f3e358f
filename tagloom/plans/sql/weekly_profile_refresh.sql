SELECT user_id, cycle AS consumption_cycle FROM ({{tag_consumption_cycle}})
