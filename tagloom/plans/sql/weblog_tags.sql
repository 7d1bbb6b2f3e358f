SELECT f.user_id, f.frequency AS browse_frequency, p.browse_pages, d.duration AS browse_duration,
       l.url AS login_url, l.band AS login_frequency
FROM ({{tag_browse_frequency}}) f
LEFT JOIN ({{browse_pages_profile}}) p USING (user_id)
LEFT JOIN ({{browse_duration_latest}}) d USING (user_id)
LEFT JOIN ({{login_frequency_top_url}}) l USING (user_id)
