x AS (
  SELECT 'orders' AS feed, loaded_at, len(reasons) > 0 AS rejected FROM o_flag
  UNION ALL SELECT 'order_items', loaded_at, len(reasons) > 0 FROM l_flag
  UNION ALL SELECT 'customers', loaded_at, len(reasons) > 0 FROM c_flag
  UNION ALL SELECT 'returns', loaded_at, len(reasons) > 0 FROM r_flag
)
SELECT feed, date_trunc('hour', loaded_at) AS window_start, count(*)::BIGINT AS rows, count(*) FILTER (WHERE rejected)::BIGINT AS rejected_rows
FROM x GROUP BY ALL
