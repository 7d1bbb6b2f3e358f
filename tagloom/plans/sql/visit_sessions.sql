WITH gaps AS (
    SELECT *, epoch_us(log_time) - epoch_us(lag(log_time) OVER (PARTITION BY user_id ORDER BY log_time, log_id)) AS gap
    FROM ({{_product_hits}})
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000000)
              OVER (PARTITION BY user_id ORDER BY log_time, log_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
SELECT user_id, min(log_time) AS visit_start, max(log_time) AS visit_end, count(*) AS hits,
       count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, visit
