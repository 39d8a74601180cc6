SELECT customer_id, signup_date, country, customer_tier, email, source_file, source_line, loaded_at,
       array_to_string(reasons, '; ') AS rejection_reason
FROM c_flag WHERE len(reasons) > 0
