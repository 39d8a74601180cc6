loads AS (
  SELECT 'orders' AS feed, source_file, loaded_at, len(reasons) > 0 AS rejected FROM o_flag
  UNION ALL SELECT 'order_items', source_file, loaded_at, len(reasons) > 0 FROM l_flag
  UNION ALL SELECT 'customers', source_file, loaded_at, len(reasons) > 0 FROM c_flag
  UNION ALL SELECT 'returns', source_file, loaded_at, len(reasons) > 0 FROM r_flag
)
SELECT feed, (timezone('UTC', loaded_at))::DATE AS load_date, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE rejected)::BIGINT AS rejected_rows,
       ((2 * count(*) FILTER (WHERE rejected) * 1000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000 AS reject_rate
FROM loads GROUP BY ALL
