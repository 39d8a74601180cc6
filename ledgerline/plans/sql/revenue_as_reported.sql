typed AS (
  SELECT order_id, loaded_at, source_file, source_line,
         date_trunc('month', (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END))::DATE AS order_month,
         round(total_amount * (100 - coalesce(discount_pct, 0)) * 0.01, 2)::DECIMAL(18,2) AS net
  FROM o_typed
),
months AS (SELECT DISTINCT date_trunc('month', loaded_at::TIMESTAMP)::DATE AS load_month FROM order_feed),
known AS (
  SELECT m.load_month, t.order_month, t.net
  FROM months m JOIN typed t ON t.loaded_at::TIMESTAMP < m.load_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.load_month, t.order_id ORDER BY t.loaded_at DESC, t.source_file DESC, t.source_line DESC) = 1
),
figures AS (
  SELECT g.order_month, m.load_month, count(k.net)::BIGINT AS orders, coalesce(sum(k.net), 0)::DECIMAL(18,2) AS net_revenue
  FROM (SELECT DISTINCT order_month FROM known) g CROSS JOIN months m
  LEFT JOIN known k ON k.order_month IS NOT DISTINCT FROM g.order_month AND k.load_month = m.load_month AND k.net >= 0
  GROUP BY g.order_month, m.load_month
),
steps AS (
  SELECT *, coalesce(lag(orders) OVER w, 0) AS orders_before, coalesce(lag(net_revenue) OVER w, 0) AS revenue_before
  FROM figures WINDOW w AS (PARTITION BY order_month ORDER BY load_month)
)
SELECT order_month, load_month, orders, net_revenue, (net_revenue - revenue_before)::DECIMAL(18,2) AS revenue_change
FROM steps WHERE orders <> orders_before OR net_revenue <> revenue_before
