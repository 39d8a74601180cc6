p AS (SELECT DISTINCT category, order_id FROM fact),
x AS (
  SELECT p.category, CASE WHEN lower(trim(r.reason)) IS NULL OR lower(trim(r.reason)) = '' THEN 'unspecified' ELSE lower(trim(r.reason)) END AS reason_key
  FROM p JOIN clean_returns r USING (order_id)
),
c AS (SELECT category, reason_key, count(*)::BIGINT AS returns FROM x GROUP BY ALL)
SELECT category, reason_key, returns,
       ((2 * returns * 1000000 + sum(returns) OVER (PARTITION BY category)) // (2 * sum(returns) OVER (PARTITION BY category)))::DOUBLE / 1000000 AS share
FROM c
