SELECT user_id,
       CAST(date_diff('day', CAST(make_timestamp(last_finish_time * 1000000) AS DATE), DATE '2024-07-01') AS INTEGER) AS recency,
       frequency,
       CAST(monetary AS DECIMAL(28, 2)) AS monetary
FROM ({{_buyers}})
