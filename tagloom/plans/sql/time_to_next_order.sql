WITH dated AS (
    SELECT member_id, order_sn, make_timestamp(min(finish_time) * 1000000)::DATE AS day
    FROM shop_orders WHERE member_id IS NOT NULL AND order_sn IS NOT NULL AND finish_time IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT day, lead(day) OVER (PARTITION BY member_id ORDER BY day, order_sn) AS next
    FROM dated WHERE day <= DATE '2024-07-01'
), lengths AS (
    SELECT coalesce(next, DATE '2024-07-01') - day AS days, next IS NOT NULL AS ended FROM waits
), counted AS (
    SELECT days, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk, count(*) FILTER (WHERE ended) AS orders
    FROM lengths GROUP BY days
)
SELECT days::INT AS days, at_risk::BIGINT AS at_risk, orders, product(1 - orders / at_risk) OVER (ORDER BY days) AS waiting
FROM counted WHERE orders > 0
