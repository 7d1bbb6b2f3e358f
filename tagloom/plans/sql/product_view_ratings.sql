SELECT user_id, product_id, count(*) AS rating FROM ({{_product_hits}}) WHERE product_id IS NOT NULL GROUP BY ALL
