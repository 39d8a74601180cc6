o AS (
  SELECT order_id, round(try_cast(total_amount AS DECIMAL(18,2)) * (100 - coalesce(nullif(trim(discount_pct), ''), '0')::DECIMAL(7,4)) * 0.01, 2)::DECIMAL(18,2) AS net_amount, min(loaded_at) AS seen
  FROM o_flag WHERE len(reasons) = 0 GROUP BY order_id, customer_id, order_date, status, total_amount, discount_pct
),
r AS (
  SELECT return_id, order_id, try_cast(refund_amount AS DECIMAL(18,2)) AS refund_amount, min(loaded_at) AS seen
  FROM r_flag WHERE len(reasons) = 0 GROUP BY return_id, order_id, return_date, reason, refund_amount
)
SELECT r.return_id, r.order_id, r.refund_amount, o.net_amount, greatest(o.seen, r.seen) AS alert_at
FROM r JOIN o ON r.order_id = o.order_id AND r.refund_amount > o.net_amount
