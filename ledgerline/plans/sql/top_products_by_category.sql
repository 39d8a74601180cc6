s AS (
  SELECT category, product_id, round(sum(line_item_amount), 2)::DECIMAL(18,2) AS revenue, sum(quantity)::BIGINT AS units
  FROM fact WHERE product_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id ASC)::INTEGER AS product_rank FROM s)
SELECT category, product_rank, product_id, revenue, units FROM r WHERE product_rank <= 5
