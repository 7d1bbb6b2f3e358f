SELECT 'high_spend_men' AS segment, user_id FROM ({{segment_high_spend_men}})
UNION ALL
SELECT 'frequent_leo_women' AS segment, user_id FROM ({{segment_frequent_leo_women}})
