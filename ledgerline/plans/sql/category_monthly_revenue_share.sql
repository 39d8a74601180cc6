monthly AS (
  SELECT order_year, order_month, category, round(sum(line_item_amount), 2)::DECIMAL(18,2) AS category_revenue
  FROM fact GROUP BY ALL
),
totals AS (
  SELECT *, round(sum(category_revenue) OVER (PARTITION BY order_year, order_month), 2)::DECIMAL(18,2) AS monthly_total_revenue
  FROM monthly
)
SELECT order_year, order_month, category, category_revenue, monthly_total_revenue,
       CASE WHEN monthly_total_revenue <> 0 THEN
         (sign(category_revenue) * sign(monthly_total_revenue)
          * ((2 * abs((category_revenue * 100)::HUGEINT) * 1000000 + abs((monthly_total_revenue * 100)::HUGEINT))
             // (2 * abs((monthly_total_revenue * 100)::HUGEINT))))::DOUBLE / 1000000 END AS category_revenue_share
FROM totals
