SELECT 'country_tier' AS level, country, customer_tier, count(*)::BIGINT AS orders, round(sum(net_amount), 2)::DECIMAL(18,2) AS net_revenue
FROM order_view GROUP BY country, customer_tier
UNION ALL
SELECT 'country', country, NULL, count(*), round(sum(net_amount), 2)::DECIMAL(18,2) FROM order_view GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, count(*), round(sum(net_amount), 2)::DECIMAL(18,2) FROM order_view
