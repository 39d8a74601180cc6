ranked AS (SELECT order_year, net_amount, row_number() OVER (PARTITION BY order_year ORDER BY net_amount) AS pos,
                  count(*) OVER (PARTITION BY order_year) AS n FROM order_view)
SELECT order_year, count(*)::BIGINT AS orders,
       min(CASE WHEN pos = (n + 1) // 2 THEN net_amount END) AS p50_net,
       min(CASE WHEN pos = (9 * n + 9) // 10 THEN net_amount END) AS p90_net,
       min(CASE WHEN pos = (99 * n + 99) // 100 THEN net_amount END) AS p99_net
FROM ranked GROUP BY 1
