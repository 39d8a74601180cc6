SELECT 'orders' AS feed, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(CASE WHEN len(reasons) = 0 THEN (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END) END)::DATE AS latest_event_date
FROM o_flag
UNION ALL
SELECT 'order_items', count(DISTINCT source_file), count(*), min(loaded_at), max(loaded_at), NULL::DATE FROM l_flag
UNION ALL
SELECT 'customers', count(DISTINCT source_file), count(*), min(loaded_at), max(loaded_at),
       max(CASE WHEN len(reasons) = 0 THEN (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
                WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END) END)::DATE
FROM c_flag
UNION ALL
SELECT 'returns', count(DISTINCT source_file), count(*), min(loaded_at), max(loaded_at),
       max(CASE WHEN len(reasons) = 0 THEN (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_date, '%Y-%m-%d')
                WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(return_date, '%d/%m/%Y') END) END)::DATE
FROM r_flag
