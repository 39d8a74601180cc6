k AS (
  SELECT order_id, coalesce(lower(trim(status)), 'unknown') AS s,
         lag(coalesce(lower(trim(status)), 'unknown')) OVER (PARTITION BY order_id ORDER BY loaded_at, source_file, source_line) AS prev
  FROM o_typed
)
SELECT prev AS from_status, s AS to_status, count(*)::BIGINT AS transitions FROM k WHERE prev IS NOT NULL AND prev <> s GROUP BY ALL
