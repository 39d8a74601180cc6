x AS (
  SELECT CASE WHEN lower(trim(r.reason)) IS NULL OR lower(trim(r.reason)) = '' THEN 'unspecified' ELSE lower(trim(r.reason)) END AS reason_key,
         (r.return_date - v.order_date)::BIGINT AS lag
  FROM clean_returns r JOIN order_view v USING (order_id)
  WHERE r.return_date IS NOT NULL AND v.order_date IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reason_key ORDER BY lag) AS pos, count(*) OVER (PARTITION BY reason_key) AS n FROM x)
SELECT reason_key, count(*)::BIGINT AS returns,
       (sign(sum(lag)) * ((2 * abs(sum(lag)) * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 AS avg_lag_days,
       min(CASE WHEN pos = (n + 1) // 2 THEN lag END)::INTEGER AS median_lag_days,
       max(lag)::INTEGER AS max_lag_days
FROM ranked GROUP BY 1
