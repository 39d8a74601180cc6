SELECT 'missing_customer_info' AS "check", order_id, customer_id, item_id, country, customer_tier, email, net_amount
FROM fact WHERE country IS NULL OR customer_tier IS NULL OR email IS NULL
UNION ALL
SELECT 'null_net_amount', order_id, customer_id, item_id, country, customer_tier, email, net_amount FROM fact WHERE net_amount IS NULL
UNION ALL
SELECT 'negative_net_amount', order_id, customer_id, item_id, country, customer_tier, email, net_amount FROM fact WHERE net_amount < 0
