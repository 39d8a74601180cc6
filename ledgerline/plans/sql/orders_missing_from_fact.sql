SELECT DISTINCT order_id,
       CASE WHEN order_id IN (SELECT order_id FROM negative_net) THEN 'negative_or_null_net' ELSE 'no_lines' END AS cause
FROM clean_orders WHERE order_id NOT IN (SELECT order_id FROM fact)
