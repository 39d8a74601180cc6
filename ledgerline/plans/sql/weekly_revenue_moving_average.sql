o AS (
  SELECT date_trunc('week', order_date)::DATE AS week_start, net_amount FROM order_view WHERE order_date IS NOT NULL
),
w AS (
  SELECT s.week_start::DATE AS week_start, count(o.week_start)::BIGINT AS orders, coalesce(sum(o.net_amount), 0)::DECIMAL(18,2) AS net_revenue
  FROM (SELECT unnest(generate_series(min(week_start)::TIMESTAMP, max(week_start)::TIMESTAMP, INTERVAL 7 DAY)) AS week_start FROM o) s
  LEFT JOIN o ON o.week_start = s.week_start::DATE GROUP BY 1
),
m AS (SELECT a.*, s.c AS cents, s.n AS n
FROM w a, LATERAL (SELECT (sum(b.net_revenue) * 100)::HUGEINT AS c, count(*) AS n FROM w b WHERE b.week_start BETWEEN a.week_start - 21 AND a.week_start) s)
SELECT week_start, orders, net_revenue, (((2 * cents + n) // (2 * n))::DECIMAL(38,0) / 100)::DECIMAL(18,2) AS moving_avg_4w FROM m
