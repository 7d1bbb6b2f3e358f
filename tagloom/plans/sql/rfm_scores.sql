SELECT user_id,
       CASE WHEN recency IS NULL THEN NULL WHEN recency <= 3 THEN 5 WHEN recency <= 6 THEN 4 WHEN recency <= 9 THEN 3
            WHEN recency <= 15 THEN 2 ELSE 1 END AS r,
       CASE WHEN frequency >= 200 THEN 5 WHEN frequency >= 150 THEN 4 WHEN frequency >= 100 THEN 3
            WHEN frequency >= 50 THEN 2 WHEN frequency >= 1 THEN 1 END AS f,
       CASE WHEN monetary IS NULL THEN NULL WHEN monetary >= 200000 THEN 5 WHEN monetary >= 100000 THEN 4
            WHEN monetary >= 50000 THEN 3 WHEN monetary >= 10000 THEN 2 ELSE 1 END AS m
FROM ({{rfm_metrics}})
