latest AS (
  SELECT return_id, arg_max_null(order_id, (loaded_at, source_file, source_line)) AS order_id,
         arg_max_null(refund_amount, (loaded_at, source_file, source_line)) AS refund_amount
  FROM r_typed GROUP BY return_id
),
g AS (
  SELECT v.order_id, v.customer_id, v.net_amount, count(*)::BIGINT AS returns, round(sum(l.refund_amount), 2)::DECIMAL(18,2) AS total_refund
  FROM latest l JOIN order_view v USING (order_id) GROUP BY ALL
)
SELECT *, (total_refund - net_amount)::DECIMAL(18,2) AS excess FROM g WHERE total_refund IS NOT NULL AND total_refund > net_amount
