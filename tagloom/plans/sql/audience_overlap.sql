WITH labels AS (
    SELECT user_id, tag, label
    FROM (
        SELECT user_id, 'gender' AS tag, gender_tag AS label FROM ({{tag_gender}})
        UNION ALL SELECT user_id, 'job', job_tag FROM ({{tag_job}})
        UNION ALL SELECT user_id, 'marriage', marriage_tag FROM ({{tag_marriage}})
        UNION ALL SELECT user_id, 'nationality', nationality_tag FROM ({{tag_nationality}})
        UNION ALL SELECT user_id, 'political_status', political_tag FROM ({{tag_political_status}})
        UNION ALL SELECT user_id, 'age_group', age_group FROM ({{tag_age_group}})
        UNION ALL SELECT user_id, 'zodiac', zodiac FROM ({{tag_zodiac}})
        UNION ALL SELECT user_id, 'login_daypart', daypart FROM ({{tag_login_daypart}})
        UNION ALL SELECT user_id, 'avg_order_amount', band FROM ({{tag_avg_order_amount}})
        UNION ALL SELECT user_id, 'max_order_amount', band FROM ({{tag_max_order_amount}})
        UNION ALL SELECT user_id, 'payment_method', payment_code FROM ({{tag_payment_method}})
        UNION ALL SELECT user_id, 'consumption_cycle', cycle FROM ({{tag_consumption_cycle}})
        UNION ALL SELECT user_id, 'browse_frequency', frequency FROM ({{tag_browse_frequency}})
    )
    WHERE label IS NOT NULL AND user_id IN (SELECT user_id FROM shop_users)
)
SELECT a.tag AS tag_a, a.label AS label_a, b.tag AS tag_b, b.label AS label_b, count(*) AS accounts
FROM labels a JOIN labels b ON a.user_id = b.user_id AND a.tag < b.tag
GROUP BY ALL
