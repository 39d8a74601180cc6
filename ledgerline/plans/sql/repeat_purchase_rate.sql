p AS (SELECT country, customer_id, count(*) AS n FROM order_view GROUP BY ALL),
g AS (SELECT country, count(customer_id)::BIGINT AS buyers, count(*) FILTER (WHERE customer_id IS NOT NULL AND n >= 2)::BIGINT AS repeat_buyers FROM p GROUP BY 1)
SELECT *, CASE WHEN buyers > 0 THEN ((2 * repeat_buyers * 1000000 + buyers) // (2 * buyers))::DOUBLE / 1000000 END AS repeat_rate FROM g
