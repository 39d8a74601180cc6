latest AS (
  SELECT order_id, customer_id,
         (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE AS order_date,
         round(total_amount * (100 - coalesce(discount_pct, 0)) * 0.01, 2)::DECIMAL(18,2) AS net_amount
  FROM o_typed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, source_line DESC) = 1
),
profiles AS (
  SELECT customer_id, signup_date, country, lower(trim(customer_tier)) AS customer_tier, email, loaded_at, source_file, source_line,
         (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
               WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END)::DATE AS signup
  FROM c_typed
),
compared AS (
  SELECT *, lag({'s': signup, 'c': country, 't': customer_tier, 'e': email}) OVER w AS prev, row_number() OVER w AS rn
  FROM profiles WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, source_file, source_line)
),
history AS (
  SELECT customer_id, country, customer_tier, loaded_at::TIMESTAMP::DATE AS day,
         (row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, source_line))::INTEGER AS version
  FROM compared
  WHERE rn = 1 OR prev.s IS DISTINCT FROM signup OR prev.c IS DISTINCT FROM country OR prev.t IS DISTINCT FROM customer_tier OR prev.e IS DISTINCT FROM email
),
chosen AS (
  SELECT o.order_id, max(h.version) FILTER (h.day <= o.order_date) AS then_version, min(h.version) AS first_version
  FROM latest o LEFT JOIN history h ON h.customer_id = o.customer_id GROUP BY o.order_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.net_amount, h.version, h.country, h.customer_tier, c.then_version IS NOT NULL AS known_then
FROM latest o JOIN chosen c ON c.order_id = o.order_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND h.version = coalesce(c.then_version, c.first_version)
