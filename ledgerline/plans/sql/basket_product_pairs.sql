b AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 10
