o AS (
  SELECT order_id, customer_id, order_date,
         lag(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_id,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_date
  FROM order_view WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT *, (order_date - previous_order_date)::INTEGER AS days_since_previous FROM o
