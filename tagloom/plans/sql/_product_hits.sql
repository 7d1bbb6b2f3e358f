SELECT log_id, global_user_id AS user_id, log_time,
       CASE WHEN regexp_full_match(tail, '[+-]?[0-9]+') THEN TRY_CAST(tail AS INTEGER) END AS product_id
FROM (SELECT *, CASE WHEN contains(loc_url, '.html') AND strpos(head, '/product/') > 0
                     THEN trim(substr(head, strpos(head, '/product/') + 9)) END AS tail
      FROM (SELECT *, split_part(loc_url, '.html', 1) AS head FROM ({{_hits}}) WHERE global_user_id IS NOT NULL))
