SELECT 'orders' AS feed, order_id AS key_value, count(*)::BIGINT AS versions FROM clean_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', item_id, count(*) FROM clean_order_lines GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM clean_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'returns', return_id, count(*) FROM clean_returns GROUP BY 2 HAVING count(*) > 1
