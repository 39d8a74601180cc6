i AS (SELECT order_id, item_id, min(line_item_amount) AS amt FROM fact GROUP BY ALL),
l AS (SELECT order_id, round(sum(amt), 2)::DECIMAL(18,2) AS lines_amount FROM i GROUP BY 1),
j AS (SELECT v.order_id, v.total_amount, l.lines_amount, (v.total_amount - l.lines_amount)::DECIMAL(18,2) AS difference
      FROM order_view v LEFT JOIN l USING (order_id))
SELECT * FROM j WHERE difference IS NULL OR difference NOT IN (0, 4.99)
