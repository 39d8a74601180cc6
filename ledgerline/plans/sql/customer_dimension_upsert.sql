SELECT customer_id,
       arg_max_null((CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
                          WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END)::DATE,
                    (loaded_at, source_file, source_line)) AS signup_date,
       arg_max_null(country, (loaded_at, source_file, source_line)) AS country,
       arg_max_null(lower(trim(customer_tier)), (loaded_at, source_file, source_line)) AS customer_tier,
       arg_max_null(email, (loaded_at, source_file, source_line)) AS email,
       max(loaded_at) AS updated_at
FROM c_typed GROUP BY customer_id
