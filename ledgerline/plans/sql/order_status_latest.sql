SELECT order_id,
       arg_max_null(customer_id, (loaded_at, source_file, source_line)) AS customer_id,
       arg_max_null((CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                     WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE,
               (loaded_at, source_file, source_line)) AS order_date,
       arg_max_null(status, (loaded_at, source_file, source_line)) AS status,
       arg_max_null(total_amount, (loaded_at, source_file, source_line)) AS total_amount,
       arg_max_null(coalesce(discount_pct, 0::DECIMAL(7,4)), (loaded_at, source_file, source_line)) AS discount_pct,
       arg_max_null(total_amount < 0, (loaded_at, source_file, source_line)) AS is_negative_amount,
       max(loaded_at) AS updated_at, count(*)::BIGINT AS versions
FROM o_typed GROUP BY order_id
