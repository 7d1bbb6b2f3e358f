SELECT b.user_id, a.band AS avg_order_amount, m.band AS max_order_amount, p.payment_code, c.cycle AS consumption_cycle, b.n
FROM ({{_buyers}}) b
JOIN ({{tag_avg_order_amount}}) a USING (user_id)
JOIN ({{tag_max_order_amount}}) m USING (user_id)
JOIN ({{tag_payment_method}}) p USING (user_id)
JOIN ({{tag_consumption_cycle}}) c USING (user_id)
