pairs AS (SELECT DISTINCT category, order_id FROM fact),
returned AS (SELECT DISTINCT order_id FROM clean_returns)
SELECT category, count(*)::BIGINT AS total_orders,
       count(r.order_id)::BIGINT AS returned_orders,
       ((2 * count(r.order_id) * 1000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000 AS return_rate
FROM pairs p LEFT JOIN returned r USING (order_id)
GROUP BY category
