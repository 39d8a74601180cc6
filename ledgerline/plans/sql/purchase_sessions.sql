o AS (
  SELECT customer_id, order_date, net_amount,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
  FROM order_view WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR order_date - prev > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM o
)
SELECT customer_id, session_no::INTEGER AS session_no, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*)::BIGINT AS orders, round(sum(net_amount), 2)::DECIMAL(18,2) AS net_revenue
FROM s GROUP BY ALL
