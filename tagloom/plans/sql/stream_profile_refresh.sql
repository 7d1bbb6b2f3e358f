SELECT user_id, p.gender, p.age_group, p.job, p.marriage, p.nationality, p.political_face,
       CASE WHEN o.n IS NULL THEN p.consumption_cycle ELSE o.consumption_cycle END AS consumption_cycle, p.spending_power,
       o.avg_order_amount, o.max_order_amount, o.payment_code,
       w.browse_frequency, w.browse_pages, w.browse_duration, w.login_frequency,
       CASE WHEN o.n IS NULL AND w.browse_frequency IS NULL THEN p.updated_at
            ELSE TIMESTAMPTZ '2024-07-01 00:00:00+00' END AS updated_at
FROM profile_tags p FULL JOIN ({{order_tags}}) o USING (user_id) FULL JOIN ({{weblog_tags}}) w USING (user_id)
