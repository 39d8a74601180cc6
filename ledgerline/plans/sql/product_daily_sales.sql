SELECT order_date, product_id, sum(quantity)::BIGINT AS units, round(sum(line_item_amount), 2)::DECIMAL(18,2) AS revenue, count(*)::BIGINT AS lines
FROM fact WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
