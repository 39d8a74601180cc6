o AS (
  SELECT customer_id, count(*)::BIGINT AS orders, round(sum(net_amount), 2)::DECIMAL(18,2) AS net_spend,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM order_view WHERE customer_id IS NOT NULL GROUP BY 1
),
r AS (
  SELECT v.customer_id, count(*)::BIGINT AS returns, count(DISTINCT r.order_id)::BIGINT AS returned_orders,
         round(sum(r.refund_amount), 2)::DECIMAL(18,2) AS refund_total
  FROM clean_returns r JOIN order_view v USING (order_id) WHERE v.customer_id IS NOT NULL GROUP BY 1
),
j AS (
  SELECT o.*, coalesce(r.returns, 0)::BIGINT AS returns, coalesce(r.returned_orders, 0)::BIGINT AS returned_orders,
         coalesce(r.refund_total, 0)::DECIMAL(18,2) AS refund_total
  FROM o LEFT JOIN r USING (customer_id)
)
SELECT *, CASE WHEN net_spend <> 0 THEN
  (sign(refund_total) * sign(net_spend) * ((2 * abs((refund_total * 100)::HUGEINT) * 1000000 + abs((net_spend * 100)::HUGEINT))
     // (2 * abs((net_spend * 100)::HUGEINT))))::DOUBLE / 1000000 END AS refund_ratio
FROM j
