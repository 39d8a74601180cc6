latest AS (
  SELECT order_id,
         arg_max_null((CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                            WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE,
                      (loaded_at, source_file, source_line)) AS order_date,
         lower(trim(arg_max_null(status, (loaded_at, source_file, source_line)))) AS k
  FROM o_typed GROUP BY order_id
)
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       count(*) FILTER (WHERE k = 'shipped')::BIGINT AS shipped, count(*) FILTER (WHERE k = 'delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE k = 'cancelled')::BIGINT AS cancelled, count(*) FILTER (WHERE k = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE k = 'processing')::BIGINT AS processing, count(*) FILTER (WHERE k = 'returned')::BIGINT AS returned,
       count(*) FILTER (WHERE k IS NULL OR k NOT IN ('shipped', 'delivered', 'cancelled', 'pending', 'processing', 'returned'))::BIGINT AS other
FROM latest GROUP BY ALL
