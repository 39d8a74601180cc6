SELECT r.*, CASE WHEN r.order_id IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL) THEN 'order_not_in_fact' ELSE 'unknown_order' END AS cause FROM clean_returns r WHERE NOT EXISTS (SELECT 1 FROM order_view v WHERE v.order_id = r.order_id)
