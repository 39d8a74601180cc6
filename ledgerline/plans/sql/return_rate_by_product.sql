p AS (SELECT DISTINCT product_id, order_id FROM fact WHERE product_id IS NOT NULL),
r AS (SELECT DISTINCT order_id FROM clean_returns)
SELECT product_id, count(*)::BIGINT AS orders, count(r.order_id)::BIGINT AS returned_orders,
       ((2 * count(r.order_id) * 1000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000 AS return_rate
FROM p LEFT JOIN r USING (order_id) GROUP BY 1
