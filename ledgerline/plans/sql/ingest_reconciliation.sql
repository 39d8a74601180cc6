SELECT 'orders' AS feed, (SELECT count(*) FROM o_flag)::BIGINT AS raw_rows, (SELECT count(*) FROM o_flag WHERE len(reasons) = 0)::BIGINT AS accepted_rows,
       (SELECT count(*) FROM o_flag WHERE len(reasons) > 0)::BIGINT AS rejected_rows, (SELECT count(*) FROM clean_orders)::BIGINT AS clean_rows
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM l_flag), (SELECT count(*) FROM l_flag WHERE len(reasons) = 0),
       (SELECT count(*) FROM l_flag WHERE len(reasons) > 0), (SELECT count(*) FROM clean_order_lines)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM c_flag), (SELECT count(*) FROM c_flag WHERE len(reasons) = 0),
       (SELECT count(*) FROM c_flag WHERE len(reasons) > 0), (SELECT count(*) FROM clean_customers)
UNION ALL
SELECT 'returns', (SELECT count(*) FROM r_flag), (SELECT count(*) FROM r_flag WHERE len(reasons) = 0),
       (SELECT count(*) FROM r_flag WHERE len(reasons) > 0), (SELECT count(*) FROM clean_returns)
