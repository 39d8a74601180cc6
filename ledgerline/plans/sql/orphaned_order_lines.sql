SELECT order_id, item_id, product_id, quantity, unit_price, category
FROM clean_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = l.order_id)
