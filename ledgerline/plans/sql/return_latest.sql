SELECT return_id,
       arg_max_null(order_id, (loaded_at, source_file, source_line)) AS order_id,
       arg_max_null((CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_date, '%Y-%m-%d')
                     WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(return_date, '%d/%m/%Y') END)::DATE,
               (loaded_at, source_file, source_line)) AS return_date,
       arg_max_null(reason, (loaded_at, source_file, source_line)) AS reason,
       arg_max_null(refund_amount, (loaded_at, source_file, source_line)) AS refund_amount,
       max(loaded_at) AS updated_at
FROM r_typed GROUP BY return_id
