m AS (
  SELECT order_year, order_month, category, round(sum(line_item_amount), 2)::DECIMAL(18,2) AS revenue
  FROM fact WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT a.order_year, a.order_month, a.category, a.revenue, b.revenue AS prior_revenue
  FROM m a LEFT JOIN m b ON b.order_year = a.order_year - 1 AND b.order_month = a.order_month
                        AND b.category IS NOT DISTINCT FROM a.category
)
SELECT *, CASE WHEN prior_revenue <> 0 THEN
  (sign(revenue - prior_revenue) * sign(prior_revenue) * ((2 * abs(((revenue - prior_revenue) * 100)::HUGEINT) * 1000000 + abs((prior_revenue * 100)::HUGEINT))
     // (2 * abs((prior_revenue * 100)::HUGEINT))))::DOUBLE / 1000000 END AS growth
FROM j
