WITH now AS ({{segment_refresh}}),
stored AS (
    SELECT DISTINCT segment, user_id FROM segment_members WHERE segment IN ('high_spend_men', 'frequent_leo_women')
)
SELECT segment, user_id, 'joined' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM stored)
UNION ALL
SELECT segment, user_id, 'left' AS change FROM (SELECT * FROM stored EXCEPT SELECT * FROM now)
