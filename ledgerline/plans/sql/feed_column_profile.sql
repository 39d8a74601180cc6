cells AS (
  SELECT 'orders' AS feed, u.* FROM (SELECT unnest([{'c': 'order_id', 'v': order_id}, {'c': 'customer_id', 'v': customer_id}, {'c': 'order_date', 'v': order_date},
    {'c': 'status', 'v': status}, {'c': 'total_amount', 'v': total_amount}, {'c': 'discount_pct', 'v': discount_pct}], recursive := true) FROM order_feed) u
  UNION ALL SELECT 'order_items', u.* FROM (SELECT unnest([{'c': 'item_id', 'v': item_id}, {'c': 'order_id', 'v': order_id}, {'c': 'product_id', 'v': product_id},
    {'c': 'quantity', 'v': quantity}, {'c': 'unit_price', 'v': unit_price}, {'c': 'category', 'v': category}], recursive := true) FROM order_line_feed) u
  UNION ALL SELECT 'customers', u.* FROM (SELECT unnest([{'c': 'customer_id', 'v': customer_id}, {'c': 'signup_date', 'v': signup_date}, {'c': 'country', 'v': country},
    {'c': 'customer_tier', 'v': customer_tier}, {'c': 'email', 'v': email}], recursive := true) FROM customer_feed) u
  UNION ALL SELECT 'returns', u.* FROM (SELECT unnest([{'c': 'return_id', 'v': return_id}, {'c': 'order_id', 'v': order_id}, {'c': 'return_date', 'v': return_date},
    {'c': 'reason', 'v': reason}, {'c': 'refund_amount', 'v': refund_amount}], recursive := true) FROM return_feed) u
),
ranked AS (
  SELECT feed, c, v, count(*) AS n, row_number() OVER (PARTITION BY feed, c ORDER BY count(*) DESC, v COLLATE "C") AS place
  FROM cells WHERE v IS NOT NULL GROUP BY feed, c, v
)
SELECT x.feed, x.c AS column_name, count_if(x.v IS NULL)::BIGINT AS nulls, count_if(trim(x.v, ' ') = '')::BIGINT AS blanks,
       count(DISTINCT x.v)::BIGINT AS distinct_values, count(DISTINCT lower(trim(x.v, ' ')))::BIGINT AS folded_values,
       any_value(r.v) AS top_value, coalesce(any_value(r.n), 0)::BIGINT AS top_rows,
       min(length(x.v))::INTEGER AS min_length, max(length(x.v))::INTEGER AS max_length
FROM cells x LEFT JOIN ranked r ON r.feed = x.feed AND r.c = x.c AND r.place = 1
GROUP BY x.feed, x.c
