SELECT user_id, list_sort(list(page_type)) AS browse_pages FROM ({{tag_browse_pages}}) GROUP BY user_id
