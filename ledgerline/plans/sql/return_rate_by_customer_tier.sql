returned AS (SELECT DISTINCT order_id FROM clean_returns)
SELECT customer_tier, count(*)::BIGINT AS total_orders,
       count(r.order_id)::BIGINT AS returned_orders,
       ((2 * count(r.order_id) * 1000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000 AS return_rate
FROM order_view v LEFT JOIN returned r USING (order_id)
GROUP BY customer_tier
