SELECT tag, label, count(*) AS n, format('{:,}', count(*)) AS n_formatted
FROM (
    SELECT 'gender' AS tag, gender_tag AS label FROM ({{tag_gender}})
    UNION ALL SELECT 'job', job_tag FROM ({{tag_job}})
    UNION ALL SELECT 'marriage', marriage_tag FROM ({{tag_marriage}})
    UNION ALL SELECT 'nationality', nationality_tag FROM ({{tag_nationality}})
    UNION ALL SELECT 'political_status', political_tag FROM ({{tag_political_status}})
    UNION ALL SELECT 'age_group', age_group FROM ({{tag_age_group}})
    UNION ALL SELECT 'zodiac', zodiac FROM ({{tag_zodiac}})
    UNION ALL SELECT 'login_daypart', daypart FROM ({{tag_login_daypart}})
    UNION ALL SELECT 'avg_order_amount', band FROM ({{tag_avg_order_amount}})
    UNION ALL SELECT 'max_order_amount', band FROM ({{tag_max_order_amount}})
    UNION ALL SELECT 'payment_method', payment_code FROM ({{tag_payment_method}})
    UNION ALL SELECT 'consumption_cycle', cycle FROM ({{tag_consumption_cycle}})
    UNION ALL SELECT 'browse_frequency', frequency FROM ({{tag_browse_frequency}})
    UNION ALL SELECT 'browse_duration', duration FROM ({{tag_browse_duration}})
)
GROUP BY tag, label
