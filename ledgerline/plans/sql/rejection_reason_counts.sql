reasons AS (
  SELECT 'orders' AS feed, unnest(reasons) AS reason FROM o_flag
  UNION ALL SELECT 'order_items', unnest(reasons) FROM l_flag
  UNION ALL SELECT 'customers', unnest(reasons) FROM c_flag
  UNION ALL SELECT 'returns', unnest(reasons) FROM r_flag
)
SELECT feed, reason, count(*)::BIGINT AS rows FROM reasons GROUP BY ALL
