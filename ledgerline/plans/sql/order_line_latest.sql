SELECT item_id,
       arg_max_null(order_id, (loaded_at, source_file, source_line)) AS order_id,
       arg_max_null(product_id, (loaded_at, source_file, source_line)) AS product_id,
       arg_max_null(quantity, (loaded_at, source_file, source_line)) AS quantity,
       arg_max_null(unit_price, (loaded_at, source_file, source_line)) AS unit_price,
       arg_max_null(coalesce(lower(trim(category)), 'unknown'), (loaded_at, source_file, source_line)) AS category,
       max(loaded_at) AS updated_at
FROM l_typed GROUP BY item_id
