g AS (
  SELECT country, order_year, order_month, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS buyers,
         round(sum(net_amount), 2)::DECIMAL(18,2) AS net_revenue
  FROM order_view GROUP BY ALL
)
SELECT *, ((sign(net_revenue) * ((2 * abs((net_revenue * 100)::HUGEINT) + orders) // (2 * orders)))::DECIMAL(38,0) / 100)::DECIMAL(18,2) AS avg_order_value
FROM g
