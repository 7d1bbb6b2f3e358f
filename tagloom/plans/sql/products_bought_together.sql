WITH baskets AS (
    SELECT DISTINCT c_order_sn, product_id FROM order_goods WHERE c_order_sn IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders
    FROM baskets a JOIN baskets b USING (c_order_sn) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS rank, companion_id, orders
FROM pairs QUALIFY rank <= 10
