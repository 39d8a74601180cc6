x AS (
  SELECT 'orders' AS feed,
         (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE AS ev,
         (timezone('UTC', loaded_at))::DATE AS ld
  FROM o_flag WHERE len(reasons) = 0
  UNION ALL
  SELECT 'returns',
         (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_date, '%Y-%m-%d')
               WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(return_date, '%d/%m/%Y') END)::DATE,
         (timezone('UTC', loaded_at))::DATE
  FROM r_flag WHERE len(reasons) = 0
),
y AS (SELECT feed, ev, (ld - ev)::BIGINT AS lag FROM x WHERE ev IS NOT NULL)
SELECT feed, date_trunc('month', ev)::DATE AS event_month,
       CASE WHEN lag < 0 THEN 'before_event' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       count(*)::BIGINT AS rows
FROM y GROUP BY ALL
