k AS (
  SELECT product_id, category, count(*) AS n FROM clean_order_lines
  WHERE product_id IS NOT NULL AND category NOT IN ('unknown', '') GROUP BY ALL
),
best AS (SELECT product_id, arg_min(category, (-n, category)) AS category_after FROM k GROUP BY 1)
SELECT l.item_id, l.order_id, l.product_id, l.category AS category_before, b.category_after
FROM clean_order_lines l LEFT JOIN best b USING (product_id)
WHERE l.product_id IS NOT NULL AND l.category IN ('unknown', '')
