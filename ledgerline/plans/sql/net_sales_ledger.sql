orders_now AS (
  SELECT order_id, customer_id,
         (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE AS order_date,
         round(total_amount * (100 - coalesce(discount_pct, 0)) * 0.01, 2)::DECIMAL(18,2) AS net_amount
  FROM o_typed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) = 1
),
refunds_now AS (
  SELECT order_id, sum(refund_amount) AS refunds
  FROM (SELECT * FROM r_typed QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) = 1)
  GROUP BY order_id
),
lines_now AS (
  SELECT order_id, item_id, product_id, coalesce(lower(trim(category)), 'unknown') AS category, round(quantity * unit_price, 2)::DECIMAL(18,2) AS line_amount
  FROM l_typed QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) = 1
),
weighed AS (
  SELECT *, CASE WHEN sum(w) OVER o > 0 THEN w ELSE 1 END AS weight
  FROM (SELECT *, (greatest(coalesce(line_amount, 0), 0) * 100)::HUGEINT AS w FROM lines_now) WINDOW o AS (PARTITION BY order_id)
),
summed AS (
  SELECT *, (sum(weight) OVER (PARTITION BY order_id ORDER BY item_id COLLATE "C"))::HUGEINT AS upto, (sum(weight) OVER (PARTITION BY order_id))::HUGEINT AS total
  FROM weighed
),
amounts AS (
  SELECT o.*, s.item_id, s.product_id, s.category, s.line_amount, s.weight::HUGEINT AS own, s.upto, s.total,
         (o.net_amount * 100)::HUGEINT AS net, (coalesce(r.refunds, 0) * 100)::HUGEINT AS refund
  FROM orders_now o LEFT JOIN refunds_now r ON r.order_id = o.order_id LEFT JOIN summed s ON s.order_id = o.order_id
  WHERE o.net_amount >= 0
)
SELECT order_id, item_id, customer_id, order_date, product_id, category, line_amount,
       (CASE WHEN item_id IS NULL THEN net ELSE (2 * net * upto + total) // (2 * total) - (2 * net * (upto - own) + total) // (2 * total) END * 0.01)::DECIMAL(18,2) AS net_share,
       (CASE WHEN item_id IS NULL THEN refund
             ELSE sign(refund) * ((2 * abs(refund) * upto + total) // (2 * total) - (2 * abs(refund) * (upto - own) + total) // (2 * total)) END * 0.01)::DECIMAL(18,2) AS refund_share
FROM amounts
